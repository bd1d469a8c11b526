-- The loadable rows of the snapshot and of the updates. The former have no update_id.
WITH written AS (
    SELECT nullif(COLUMNS(* EXCLUDE (update_id, exported_at, received_at)), ''), update_id, exported_at
    FROM (FROM raw_licenses UNION ALL BY NAME FROM license_updates)
)
SELECT CASE WHEN x.number IS NOT NULL AND y.number IS NOT NULL THEN {'x': x.number, 'y': y.number} END
        AS geometry,
    r.* REPLACE (y.number AS latitude, x.number AS longitude)
FROM written r
LEFT JOIN parsed_numbers x ON x.text = r.longitude AND NOT x.is_grouped
LEFT JOIN parsed_numbers y ON y.text = r.latitude AND NOT y.is_grouped
WHERE (x.text IS NOT NULL OR coalesce(trim(r.longitude, ' '), '') = '')
    AND (y.text IS NOT NULL OR coalesce(trim(r.latitude, ' '), '') = '')
