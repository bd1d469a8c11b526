-- Each building's ground area and wall length, against the declared figures.
WITH measured AS (
    SELECT shape, cos(radians((ymin + ymax) / 2)) AS x_scale, area * x_scale * 111195 * 111195 AS ground,
        111195 * sum(sqrt(((x2 - x1) * cos(radians((ymin + ymax) / 2))) ^ 2 + (y2 - y1) ^ 2)) AS perimeter_m
    FROM shape_summaries JOIN shape_edges USING (shape)
    GROUP BY shape, area, ymin, ymax
)
SELECT objectid, if(ground < 1e-6, 0, ground) AS area_m2, perimeter_m,
    CASE WHEN shape_area > 0 THEN area_m2 / (shape_area * 0.3048 * 0.3048) END AS area_ratio,
    CASE WHEN length > 0 THEN perimeter_m / (length * 0.3048) END AS perimeter_ratio
FROM loaded_footprints JOIN measured ON shape = md5(geometry::VARCHAR)
