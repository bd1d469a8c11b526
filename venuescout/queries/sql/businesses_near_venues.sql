-- How lively the 150 meters around each venue are.
WITH located AS (
    SELECT subcategory, fit_category, radians(longitude) AS x, radians(latitude) AS y
    FROM conform_businesses LEFT JOIN fit_tiers USING (subcategory)
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
), near AS (
    SELECT objectid, subcategory, fit_category, true AS is_near
    FROM located_venues a JOIN located b ON b.y BETWEEN a.y - 0.00003 AND a.y + 0.00003
    WHERE 2 * 6371008.8 * asin(sqrt(sin((b.y - a.y) / 2) ^ 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ^ 2)) <= 150
)
SELECT objectid, count(is_near) AS n_businesses, count(fit_category) AS n_listed,
    count(DISTINCT subcategory) AS n_subcategories
FROM located_venues LEFT JOIN near USING (objectid)
GROUP BY objectid
