-- Each footprint with its centroid.
SELECT f.*, centroid_x, centroid_y
FROM loaded_footprints f LEFT JOIN shape_summaries ON shape = md5(geometry::VARCHAR)
