-- Each venue with its outline, shells counterclockwise and holes clockwise.
WITH rings AS (
    SELECT shape, polygon, ring,
        list_append(list([x1, y1] ORDER BY position), last([x2, y2] ORDER BY position)) AS points,
        sum((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)) / 2 AS area
    FROM shape_edges
    GROUP BY shape, polygon, ring
), polygons AS (
    SELECT shape, polygon,
        list(if(abs(area) < 1e-16 OR (area > 0) = (ring = 0), points, list_reverse(points)) ORDER BY ring) AS rings
    FROM rings
    GROUP BY ALL
), outlines AS (
    SELECT shape, list(rings ORDER BY polygon) AS coordinates FROM polygons GROUP BY ALL
)
SELECT objectid, v.name, v.bin, borough, best_fit_category, business_count, coordinates
FROM export_venues v
JOIN loaded_footprints USING (objectid)
LEFT JOIN outlines ON shape = md5(geometry::VARCHAR)
