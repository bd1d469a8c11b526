-- Records in different registries with the same name within 50 meters.
WITH named AS (
    SELECT source, source || ':' || source_id AS record, unnest([name, dba_name]) AS text, longitude, latitude
    FROM conform_businesses
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90 AND (longitude <> 0 OR latitude <> 0)
), keyed AS (
    SELECT source, record, key, radians(longitude) AS x, radians(latitude) AS y FROM named JOIN name_keys USING (text)
)
SELECT a.record AS record_a, b.record AS record_b, min(
    2 * 6371008.8 * asin(sqrt(sin((b.y - a.y) / 2) ^ 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ^ 2))
) AS distance_m
FROM keyed a JOIN keyed b ON a.key = b.key AND a.source <> b.source AND a.record < b.record
GROUP BY ALL
HAVING distance_m <= 50
