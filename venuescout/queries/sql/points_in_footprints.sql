-- Each distinct point with every footprint that strictly contains it.
SELECT x AS longitude, y AS latitude, objectid, bin AS footprint_bin
FROM loaded_footprints JOIN contained_points ON shape = md5(geometry::VARCHAR)
