-- The addresses with so many registrations that they are unlikely to be premises.
WITH registered AS (
    SELECT dos_process_address_1 AS line, dos_process_zip AS code, dos_id FROM loaded_corporations
    UNION ALL BY NAME
    SELECT concat_ws(' ', building_number, street1) AS line, zip_code AS code, business_unique_id FROM loaded_licenses
)
SELECT street, zip, count(DISTINCT dos_id) FILTER (trim(dos_id, ' ') <> '') AS n_corporations,
    count(DISTINCT business_unique_id) FILTER (trim(business_unique_id, ' ') <> '') AS n_license_holders
FROM registered JOIN address_keys USING (line, code)
GROUP BY ALL
HAVING n_corporations + n_license_holders >= 20
