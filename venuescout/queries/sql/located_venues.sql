-- The venues that have a centroid, with it in radians.
SELECT *, radians(longitude) AS x, radians(latitude) AS y FROM export_venues WHERE latitude IS NOT NULL
