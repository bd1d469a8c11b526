-- The status, size and extent of every WKT value in the snapshots.
WITH drawn AS (
    SELECT 'raw_footprints' AS table_name, objectid AS row_key, the_geom FROM raw_footprints
    UNION ALL SELECT 'raw_landmarks', bin, the_geom FROM raw_landmarks
), decoded AS (
    SELECT table_name, row_key, the_geom <> '' AS is_present, s.text, len(geometry) AS n_polygons,
        len(flatten(geometry)) AS n_rings, flatten(flatten(geometry)) AS points
    FROM drawn LEFT JOIN parsed_shapes s ON s.text = the_geom
    UNION ALL
    SELECT 'raw_food_stores', license_number, trim(georeference, ' ') <> '', p.text,
        if(geometry IS NULL, NULL, 0), if(geometry IS NULL, NULL, 0), if(geometry IS NULL, NULL, [geometry])
    FROM raw_food_stores LEFT JOIN parsed_points p ON p.text = georeference
)
SELECT table_name, nullif(row_key, '') AS row_key,
    CASE WHEN points IS NOT NULL THEN 'ok' WHEN text IS NOT NULL THEN 'empty'
        WHEN is_present THEN 'bad' ELSE 'missing' END AS status,
    n_polygons::INTEGER AS n_polygons, n_rings::INTEGER AS n_rings, len(points)::INTEGER AS n_vertices,
    list_min([v.x FOR v IN points]) AS xmin, list_min([v.y FOR v IN points]) AS ymin,
    list_max([v.x FOR v IN points]) AS xmax, list_max([v.y FOR v IN points]) AS ymax
FROM decoded
