-- Every business with each footprint that contains it.
SELECT source, source_id, longitude, latitude, objectid, footprint_bin
FROM conform_businesses JOIN points_in_footprints USING (longitude, latitude)
