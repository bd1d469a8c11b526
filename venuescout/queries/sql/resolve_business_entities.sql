-- One entity per real business across the four registries.
WITH RECURSIVE links AS (
    SELECT record_a AS record_id, record_b AS other FROM duplicate_business_pairs
    UNION ALL SELECT record_b, record_a FROM duplicate_business_pairs
), reached AS (
    SELECT source || ':' || source_id AS start, start AS record_id FROM conform_businesses WHERE source_id IS NOT NULL
    UNION SELECT start, other FROM reached JOIN links USING (record_id)
)
SELECT start AS record_id, min(r.record_id) AS entity_id, count(*) AS n_records,
    count(DISTINCT split_part(r.record_id, ':', 1))::INTEGER AS n_sources
FROM reached r
GROUP BY start
