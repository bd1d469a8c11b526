-- Every edge of every distinct footprint, landmark and boundary shape. A shape is known by a digest.
WITH shapes AS (
    SELECT DISTINCT md5(geometry::VARCHAR) AS shape, geometry FROM loaded_footprints
    UNION SELECT md5(geometry::VARCHAR), geometry FROM loaded_landmarks
    UNION SELECT md5(geometry::VARCHAR), geometry FROM boundary_feature_scan
), polygons AS (
    SELECT shape, geometry[1][1][1] AS origin, unnest(range(len(geometry))) AS polygon, unnest(geometry) AS rings
    FROM shapes
), rings AS (
    SELECT shape, origin, polygon, unnest(range(len(rings))) AS ring, unnest(rings) AS points FROM polygons
)
SELECT shape, polygon, ring, position, origin.x AS x0, origin.y AS y0, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
FROM (
    SELECT * EXCLUDE (points), unnest(range(len(points) - 1)) AS position,
        unnest(points[:-2]) AS a, unnest(points[2:]) AS b
    FROM rings
)
