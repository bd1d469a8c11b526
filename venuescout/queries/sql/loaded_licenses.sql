-- The licenses of the snapshot whose coordinates can be read.
SELECT * EXCLUDE (update_id, exported_at) FROM license_versions WHERE update_id IS NULL
