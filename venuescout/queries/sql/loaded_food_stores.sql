-- The food stores whose point and square footage can be read.
SELECT p.geometry, county, license_number, operation_type, establishment_type, entity_name, dba_name,
    street_number, street_name, address_line_2, address_line_3, city, state, zip_code,
    TRY_CAST(round(n.number) AS INTEGER) AS square_footage
FROM (SELECT nullif(COLUMNS(*), '') FROM raw_food_stores) r
LEFT JOIN parsed_points p ON p.text = r.georeference
LEFT JOIN parsed_numbers n ON n.text = r.square_footage
WHERE (p.text IS NOT NULL OR coalesce(trim(r.georeference, ' '), '') = '')
    AND (TRY_CAST(round(n.number) AS INTEGER) IS NOT NULL OR coalesce(trim(r.square_footage, ' '), '') = '')
