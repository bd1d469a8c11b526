-- The footprints whose shape and measures can be read.
SELECT s.geometry, name, bin, doitt_id, a.number AS shape_area, base_bbl, objectid, construction_year,
    feature_code, geometry_source, g.number AS ground_elevation, h.number AS height_roof, last_edited_date,
    last_status_type, map_pluto_bbl, l.number AS length
FROM (SELECT nullif(COLUMNS(*), '') FROM raw_footprints) r
JOIN parsed_shapes s ON s.text = r.the_geom
LEFT JOIN parsed_numbers a ON a.text = r.shape_area
LEFT JOIN parsed_numbers g ON g.text = r.ground_elevation
LEFT JOIN parsed_numbers h ON h.text = r.height_roof
LEFT JOIN parsed_numbers l ON l.text = r.length
WHERE [a.text, g.text, h.text, l.text]
    IS NOT DISTINCT FROM [r.shape_area, r.ground_elevation, r.height_roof, r.length]
