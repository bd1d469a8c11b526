-- Every business point and centroid with each shape that strictly contains it, by casting a ray upward.
WITH points AS (
    SELECT geometry.x AS x, geometry.y AS y FROM conform_businesses
    UNION SELECT centroid_x, centroid_y FROM shape_summaries
), tested AS (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
    FROM (SELECT shape, x, y FROM points JOIN shape_summaries ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax)
    JOIN shape_edges USING (shape)
    WHERE x BETWEEN least(x1, x2) AND greatest(x1, x2)
), rings AS (
    SELECT shape, x, y, polygon, ring,
        count(*) FILTER ((x1 <= x AND x < x2 AND side < 0) OR (x2 <= x AND x < x1 AND side > 0)) % 2 = 1 AS is_in,
        bool_or(side = 0 AND y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS is_on
    FROM tested
    GROUP BY ALL
), polygons AS (
    SELECT shape, x, y, polygon, bool_or(is_on) AS is_on,
        bool_or(is_in AND ring = 0) AND NOT bool_or(is_in AND ring > 0) AS is_in
    FROM rings
    GROUP BY ALL
)
SELECT shape, x, y FROM polygons GROUP BY ALL HAVING bool_or(is_in) AND NOT bool_or(is_on)
