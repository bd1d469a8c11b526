-- Business and candidate counts per web map tile, from zoom 8 to 16.
WITH zoomed AS (
    SELECT longitude, latitude, fit_category, unnest(range(8, 17))::INTEGER AS zoom
    FROM conform_businesses LEFT JOIN fit_tiers USING (subcategory)
    WHERE longitude >= -180 AND longitude < 180 AND abs(latitude) <= 85
)
SELECT zoom, floor(2 ^ zoom * (longitude + 180) / 360)::INTEGER AS tile_x,
    floor(2 ^ zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INTEGER AS tile_y,
    count(*) AS n_businesses, count(fit_category) AS n_listed
FROM zoomed
GROUP BY ALL
