-- Every business with each feature, of any boundary file, that contains it.
SELECT source, source_id, longitude, latitude, file_name, feature_index
FROM conform_businesses JOIN points_in_boundaries USING (longitude, latitude)
