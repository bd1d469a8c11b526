-- How often each map tag is filled, and its most frequent value.
WITH pairs AS (
    SELECT unnest(map_keys(tags)) AS tag_key, unnest(map_values(tags)) AS value, other_tags
    FROM place_versions
    WHERE response_id IS NULL
), counted AS (
    SELECT tag_key, value, count(*) AS n, bool_or(list_contains(json_keys(other_tags), tag_key)) AS is_other
    FROM pairs
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT tag_key, sum(n)::BIGINT AS n_elements, count(*) AS n_values,
    first(value ORDER BY n DESC, value) AS top_value, bool_or(is_other) IS NOT TRUE AS is_column
FROM counted
GROUP BY ALL
