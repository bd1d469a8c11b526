-- Each business of a listed kind with its tier, once per boundary feature that contains it.
SELECT b.*, fit_category
FROM conform_businesses b
JOIN fit_tiers USING (subcategory)
JOIN points_in_boundaries USING (longitude, latitude)
WHERE file_name = '90_minute.geojson'
