-- Each candidate with every numbered footprint that strictly contains it.
SELECT * FROM derived_businesses JOIN points_in_footprints USING (longitude, latitude) WHERE footprint_bin IS NOT NULL
