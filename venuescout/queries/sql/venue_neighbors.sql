-- Every ordered pair of different venues that are at most 100 meters apart.
SELECT a.objectid, b.objectid AS other,
    2 * 6371008.8 * asin(sqrt(sin((b.y - a.y) / 2) ^ 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ^ 2)) AS meters
FROM located_venues a JOIN located_venues b ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
WHERE a.objectid <> b.objectid AND meters <= 100
