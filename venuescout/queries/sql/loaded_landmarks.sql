-- The landmark entries whose shape and measures can be read, under their loaded column names.
SELECT s.geometry, r.* EXCLUDE (the_geom, shape_leng, shape_area) RENAME (
    des_addres AS designated_address, arch_build AS architect_builder, own_devel AS owner_developer,
    alt_arch_1 AS alt_architect_1, alt_arch_2 AS alt_architect_2, style_prim AS style_primary,
    style_sec AS style_secondary, style_oth AS style_other, mat_prim AS material_primary,
    mat_sec AS material_secondary, mat_third AS material_third, mat_four AS material_fourth,
    mat_other AS material_other, use_orig AS use_original, build_type AS building_type,
    build_oth AS building_type_other, build_nme AS building_name, hist_dist AS historic_district,
    lm_orig AS landmark_original, lm_new AS landmark_new
), l.number AS shape_length, a.number AS shape_area
FROM (SELECT nullif(COLUMNS(*), '') FROM raw_landmarks) r
JOIN parsed_shapes s ON s.text = r.the_geom
LEFT JOIN parsed_numbers l ON l.text = r.shape_leng
LEFT JOIN parsed_numbers a ON a.text = r.shape_area
WHERE [l.text, a.text] IS NOT DISTINCT FROM [r.shape_leng, r.shape_area]
