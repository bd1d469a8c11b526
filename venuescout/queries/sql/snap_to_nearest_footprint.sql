-- The nearest building for each candidate whose point lies in the street or on a wall.
WITH strays AS (
    SELECT DISTINCT source, source_id, longitude, latitude
    FROM derived_businesses ANTI JOIN points_in_footprints USING (longitude, latitude)
), walls AS (
    SELECT longitude, latitude, objectid, bin, 111195 * cos(radians(latitude)) AS x_scale,
        (x1 - longitude) * x_scale AS px, (y1 - latitude) * 111195 AS py,
        (x2 - longitude) * x_scale AS qx, (y2 - latitude) * 111195 AS qy
    FROM (SELECT DISTINCT longitude, latitude FROM strays)
    JOIN shape_summaries
        ON longitude BETWEEN xmin - 0.002 AND xmax + 0.002 AND latitude BETWEEN ymin - 0.001 AND ymax + 0.001
    JOIN loaded_footprints ON shape = md5(geometry::VARCHAR)
    JOIN shape_edges USING (shape)
), distances AS (
    SELECT longitude, latitude, objectid, bin, min(CASE
        WHEN px * (qx - px) + py * (qy - py) >= 0 THEN sqrt(px * px + py * py)
        WHEN qx * (qx - px) + qy * (qy - py) <= 0 THEN sqrt(qx * qx + qy * qy)
        ELSE abs(px * qy - qx * py) / sqrt((qx - px) ^ 2 + (qy - py) ^ 2)
    END) AS meters
    FROM walls
    GROUP BY ALL
    HAVING meters <= 25
), tied AS (
    FROM distances QUALIFY meters <= min(meters) OVER (PARTITION BY longitude, latitude) + 1e-6
), nearest AS (
    FROM tied QUALIFY objectid = min(objectid) OVER (PARTITION BY longitude, latitude)
)
SELECT source, source_id, longitude, latitude, objectid, bin, if(meters < 1e-6, 0, meters) AS distance_m
FROM strays LEFT JOIN nearest USING (longitude, latitude)
