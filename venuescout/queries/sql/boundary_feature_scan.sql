-- One shape per feature of every boundary file.
WITH documents AS (
    SELECT file_name, (CASE WHEN json_valid(body) THEN body END)::JSON AS document FROM boundary_files
), listed AS (
    SELECT file_name, CASE document ->> 'type'
        WHEN 'FeatureCollection' THEN [json_extract(f, 'geometry') FOR f IN json_extract(document, '$.features[*]')]
        WHEN 'Feature' THEN [json_extract(document, 'geometry')]
        ELSE [document]
    END AS members
    FROM documents
), features AS (
    SELECT file_name, unnest(range(len(members)))::INTEGER AS feature_index, unnest(members) AS member FROM listed
), shapes AS (
    SELECT file_name, feature_index, member ->> 'type' AS geometry_type, list_transform(
        CASE geometry_type
            WHEN 'Polygon' THEN [TRY_CAST(json_extract(member, 'coordinates') AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN TRY_CAST(json_extract(member, 'coordinates') AS DOUBLE[][][][])
        END, lambda p: [[{'x': v[1], 'y': v[2]} FOR v IN r] FOR r IN p]
    ) AS geometry
    FROM features
)
SELECT * EXCLUDE (points),
    list_min([v.x FOR v IN points]) AS xmin, list_min([v.y FOR v IN points]) AS ymin,
    list_max([v.x FOR v IN points]) AS xmax, list_max([v.y FOR v IN points]) AS ymax
FROM (SELECT *, flatten(flatten(geometry)) AS points FROM shapes)
WHERE len(points) > 0
