-- Each landmark entry with its centroid.
SELECT l.*, centroid_x, centroid_y
FROM loaded_landmarks l LEFT JOIN shape_summaries ON shape = md5(geometry::VARCHAR)
