-- The stored map places after merging the later replies into them.
SELECT * EXCLUDE (response_id, element_index, tags)
FROM place_versions
WHERE osm_id IS NOT NULL
WINDOW place AS (PARTITION BY osm_type, osm_id)
QUALIFY count(response_id) OVER place = 0
    OR row_number() OVER (place ORDER BY fetched_at DESC NULLS LAST, response_id DESC, element_index DESC) = 1
