-- Each spelling of a street line and ZIP code that has a key, with that key.
WITH written AS (
    SELECT address_street AS line, address_zip AS code FROM conform_businesses
    UNION SELECT location_address_1, location_zip FROM loaded_corporations
    UNION SELECT dos_process_address_1, dos_process_zip FROM loaded_corporations
)
SELECT line, code, array_to_string([
    CASE word WHEN 'street' THEN 'st' WHEN 'avenue' THEN 'ave' WHEN 'road' THEN 'rd' WHEN 'place' THEN 'pl'
        WHEN 'boulevard' THEN 'blvd' ELSE word END
    FOR word IN regexp_extract_all(lower(line), '[\pL\pN]+')
], ' ') AS street, left(trim(code, ' '), 5) AS zip
FROM written
WHERE street <> '' AND zip <> ''
