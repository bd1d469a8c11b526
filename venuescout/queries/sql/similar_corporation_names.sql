-- The corporation names that nearly equal a candidate's.
WITH grams AS (
    SELECT DISTINCT key, unnest([substring(key, start, 3) FOR start IN range(1, length(key) - 1)]) AS gram
    FROM name_keys
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY key) AS size FROM grams
), of_businesses AS (
    FROM sized WHERE key IN (SELECT key FROM derived_businesses JOIN name_keys ON text = name)
), of_corporations AS (
    FROM sized WHERE key IN (SELECT key FROM loaded_corporations JOIN name_keys ON text = entity_name)
)
SELECT b.key AS business_key, c.key AS corporation_key, count(*) / (b.size + c.size - count(*)) AS similarity
FROM of_businesses b JOIN of_corporations c ON b.gram = c.gram AND b.key <> c.key
GROUP BY b.key, c.key, b.size, c.size
HAVING similarity >= 0.8
