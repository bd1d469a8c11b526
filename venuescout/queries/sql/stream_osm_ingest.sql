-- The latest state of every map place after streaming the map service's replies.
SELECT osm_type, osm_id, count(DISTINCT response_id) OVER place AS n_responses,
    min(fetched_at) OVER place AS first_seen, fetched_at AS last_seen, name,
    coalesce(amenity, shop, tourism, craft, office, leisure) AS subcategory, latitude, longitude
FROM place_versions
WHERE response_id IS NOT NULL AND osm_id IS NOT NULL
WINDOW place AS (PARTITION BY osm_type, osm_id)
QUALIFY row_number() OVER (place ORDER BY fetched_at DESC, response_id DESC, element_index DESC) = 1
