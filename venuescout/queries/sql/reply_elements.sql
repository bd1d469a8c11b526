-- The elements of every successful and well-formed reply of the map service.
WITH good AS (
    SELECT DISTINCT response_id, fetched_at, body FROM osm_responses WHERE http_status = 200
), listed AS (
    SELECT response_id, fetched_at, from_json(CASE WHEN json_valid(body) THEN body END, '{"elements": [{
        "id": "BIGINT", "type": "VARCHAR", "lat": "DOUBLE", "lon": "DOUBLE",
        "center": {"lat": "DOUBLE", "lon": "DOUBLE"}, "tags": "MAP(VARCHAR, VARCHAR)"
    }]}').elements AS elements
    FROM good
)
SELECT response_id, element_index, fetched_at, element.*
FROM (SELECT *, unnest(elements) AS element, unnest(range(len(elements)))::INTEGER AS element_index FROM listed)
