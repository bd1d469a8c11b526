-- The businesses inside the default boundary, each once.
SELECT *
FROM conform_businesses
SEMI JOIN (FROM points_in_boundaries WHERE file_name = '90_minute.geojson') USING (longitude, latitude)
