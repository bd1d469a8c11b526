-- Which footprints decode but are flat, cross themselves or have a stray hole.
WITH drawn AS (
    SELECT objectid, md5(geometry::VARCHAR) AS shape FROM loaded_footprints WHERE geometry IS NOT NULL
), edges AS (
    FROM shape_edges SEMI JOIN drawn USING (shape)
), flat AS (
    SELECT shape
    FROM edges
    GROUP BY shape, polygon, ring
    HAVING abs(sum((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0))) / 2 < 1e-16
), crossing AS (
    SELECT shape
    FROM edges a JOIN edges b USING (shape)
    WHERE sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
            * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
        AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
            * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0
), stray AS (
    SELECT shape
    FROM (
        SELECT s.*, h.ring AS hole, h.position AS corner, h.x1 AS x, h.y1 AS y,
            (s.x2 - s.x1) * (h.y1 - s.y1) - (s.y2 - s.y1) * (h.x1 - s.x1) AS side
        FROM edges h JOIN edges s USING (shape, polygon)
        WHERE h.ring > 0 AND s.ring = 0
    )
    GROUP BY shape, polygon, hole, corner
    HAVING count(*) FILTER ((x1 <= x AND x < x2 AND side < 0) OR (x2 <= x AND x < x1 AND side > 0)) % 2 = 0
        AND NOT bool_or(side = 0 AND (x - x1) * (x - x2) <= 0 AND (y - y1) * (y - y2) <= 0)
), repeats AS (
    SELECT shape, (count(*) FILTER (x1 = x2 AND y1 = y2))::INTEGER AS n_repeated_vertices FROM edges GROUP BY shape
), flagged AS (
    SELECT objectid, shape IN (FROM flat) AS has_flat_ring, shape IN (FROM crossing) AS has_crossing,
        shape IN (FROM stray) AS has_stray_hole, n_repeated_vertices
    FROM drawn JOIN repeats USING (shape)
)
SELECT *, NOT (has_flat_ring OR has_crossing OR has_stray_hole) AS is_sound FROM flagged
