-- One row per venue document and entry of its business list.
SELECT * EXCLUDE (entry), entry.*
FROM (
    SELECT name AS venue_name, bin, borough, latitude, longitude, is_landmark, business_count,
        unnest(range(business_count))::INTEGER AS business_index, unnest(contained_businesses) AS entry
    FROM export_venues
)
