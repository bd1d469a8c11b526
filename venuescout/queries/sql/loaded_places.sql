-- The located elements of the map extract, with their main tags as columns.
SELECT * EXCLUDE (fetched_at, response_id, element_index, tags) FROM place_versions WHERE response_id IS NULL
