-- The bounds, area and centroid of every shape.
WITH shifted AS (
    SELECT *, (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) AS cross_product,
        (x1 - x0) + (x2 - x0) AS x_sum, (y1 - y0) + (y2 - y0) AS y_sum, sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2) AS length
    FROM shape_edges
), weighted AS (
    SELECT *, cross_product * sign(sum(cross_product) OVER (PARTITION BY shape, polygon, ring))
        * if(ring = 0, 1, -1) AS weight
    FROM shifted
)
SELECT shape, min(x1) AS xmin, min(y1) AS ymin, max(x1) AS xmax, max(y1) AS ymax, sum(weight) / 2 AS area,
    x0 + coalesce(
        sum(weight * x_sum) / 3 / nullif(sum(weight), 0), sum(length * x_sum) / 2 / nullif(sum(length), 0), 0
    ) AS centroid_x,
    y0 + coalesce(
        sum(weight * y_sum) / 3 / nullif(sum(weight), 0), sum(length * y_sum) / 2 / nullif(sum(length), 0), 0
    ) AS centroid_y
FROM weighted
GROUP BY shape, x0, y0
