-- All four registries in one schema: which column of each fills which shared column.
FROM conform_osm_businesses
UNION ALL BY NAME
SELECT geometry, 'dca_license' AS source, license_number AS source_id, business_name AS name,
    dba_trade_name AS dba_name, business_category AS category, license_type AS subcategory,
    concat_ws(' ', building_number, street1) AS address_street, city AS address_city, state AS address_state,
    zip_code AS address_zip, borough, contact_phone AS phone, latitude, longitude, bin, bbl
FROM loaded_licenses
UNION ALL BY NAME
SELECT geometry, 'retail_food' AS source, license_number AS source_id, entity_name AS name, dba_name,
    'food_retail' AS category, establishment_type AS subcategory,
    concat_ws(' ', street_number, street_name) AS address_street, city AS address_city, state AS address_state,
    zip_code AS address_zip, geometry.y AS latitude, geometry.x AS longitude
FROM loaded_food_stores
UNION ALL BY NAME
SELECT geometry, 'sbs_certified' AS source, account_number AS source_id, vendor_formal_name AS name,
    vendor_dba AS dba_name, naics_sector AS category, coalesce(naics_title, certification) AS subcategory,
    address_line_1 AS address_street, city AS address_city, state AS address_state, postcode AS address_zip,
    borough, telephone AS phone, website, latitude, longitude, bin, bbl
FROM loaded_certified
