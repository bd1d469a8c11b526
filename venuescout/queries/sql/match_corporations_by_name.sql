-- The corporations that bear each candidate's name, and whom to contact.
WITH filings AS (
    SELECT key, dos_id, entity_name, dos_process_name
    FROM loaded_corporations JOIN name_keys ON text = entity_name
    WHERE dos_id IS NOT NULL
), named AS (
    SELECT source, source_id, name, dba_name, unnest([name, dba_name]) AS text FROM derived_businesses
)
SELECT source, source_id, name, dba_name, count(DISTINCT dos_id) AS n_corporations, min(dos_id) AS dos_id,
    first(entity_name ORDER BY dos_id NULLS LAST, entity_name) AS entity_name,
    first(dos_process_name ORDER BY dos_id NULLS LAST, entity_name, dos_process_name NULLS LAST) AS dos_process_name
FROM named LEFT JOIN name_keys USING (text) LEFT JOIN filings USING (key)
GROUP BY source, source_id, name, dba_name
