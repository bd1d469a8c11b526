-- Every number and geometry in the snapshots that would stop a strict load.
WITH cells AS (
    SELECT 'raw_footprints' AS table_name, objectid AS row_key, column_name, value
    FROM (FROM raw_footprints WHERE the_geom <> '')
    UNPIVOT (value FOR column_name IN (the_geom, shape_area, ground_elevation, height_roof, length))
    UNION ALL
    SELECT 'raw_landmarks', bin, column_name, value
    FROM (FROM raw_landmarks WHERE the_geom <> '')
    UNPIVOT (value FOR column_name IN (the_geom, shape_leng, shape_area))
    UNION ALL
    SELECT 'raw_sbs', account_number, column_name, value
    FROM raw_sbs UNPIVOT (value FOR column_name IN (latitude, longitude))
    UNION ALL
    SELECT 'raw_licenses', license_number, column_name, value
    FROM raw_licenses UNPIVOT (value FOR column_name IN (latitude, longitude))
    WHERE trim(value, ' ') <> ''
    UNION ALL
    SELECT 'raw_food_stores', license_number, column_name, value
    FROM raw_food_stores UNPIVOT (value FOR column_name IN (square_footage, georeference))
    WHERE trim(value, ' ') <> ''
)
SELECT table_name, nullif(row_key, '') AS row_key, column_name, value
FROM cells
WHERE value <> '' AND NOT CASE
    WHEN column_name = 'the_geom' THEN value IN (SELECT text FROM parsed_shapes)
    WHEN column_name = 'georeference' THEN value IN (SELECT text FROM parsed_points)
    WHEN column_name IN ('latitude', 'longitude') THEN value IN (SELECT text FROM parsed_numbers WHERE NOT is_grouped)
    WHEN column_name = 'square_footage'
        THEN value IN (SELECT text FROM parsed_numbers WHERE round(number) BETWEEN -2147483648 AND 2147483647)
    ELSE value IN (SELECT text FROM parsed_numbers)
END
