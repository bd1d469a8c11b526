-- The tag values that at least one in 200 map elements has.
SELECT tag_key, tag_value, count(*) AS approx_count
FROM (SELECT unnest(map_keys(tags)) AS tag_key, unnest(map_values(tags)) AS tag_value FROM osm_elements)
WHERE tag_value IS NOT NULL
GROUP BY ALL
HAVING 200 * count(*) >= (SELECT count(*) FROM osm_elements)
