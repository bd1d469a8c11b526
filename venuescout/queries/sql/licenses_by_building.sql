-- The licenses of each building, and whether the building is a venue.
WITH categories AS (
    SELECT bin, business_category, count(*) AS n
    FROM loaded_licenses
    WHERE license_status = 'Active' AND trim(business_category, ' ') <> ''
    GROUP BY ALL
)
SELECT bin, count(*) AS n_licenses, count(*) FILTER (license_status = 'Active') AS n_active,
    count(DISTINCT business_unique_id) FILTER (trim(business_unique_id, ' ') <> '') AS n_holders,
    (SELECT first(business_category ORDER BY n DESC, business_category) FROM categories c WHERE c.bin = l.bin)
        AS top_category,
    (SELECT count(*) FROM loaded_footprints f WHERE f.bin = l.bin) AS n_footprints,
    bin IN (SELECT footprint_bin FROM housed_candidates) AS is_venue
FROM loaded_licenses l
WHERE trim(bin, ' ') <> ''
GROUP BY bin
