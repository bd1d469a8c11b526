-- Each distinct point with every boundary feature that strictly contains it.
SELECT x AS longitude, y AS latitude, file_name, feature_index
FROM boundary_feature_scan JOIN contained_points ON shape = md5(geometry::VARCHAR)
