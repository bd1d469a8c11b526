-- Coordinates for corporations, from geocoded businesses at the same address.
WITH votes AS (
    SELECT street, zip, longitude, latitude, count(*) AS n
    FROM conform_businesses JOIN address_keys ON line = address_street AND code = address_zip
    WHERE geometry IS NOT NULL AND (longitude <> 0 OR latitude <> 0)
    GROUP BY ALL
), known AS (
    FROM (FROM votes QUALIFY row_number() OVER (PARTITION BY street, zip ORDER BY n DESC, longitude, latitude) = 1)
    JOIN address_keys USING (street, zip)
)
SELECT dos_id, entity_name,
    CASE WHEN l.zip IS NOT NULL THEN 'location' WHEN p.zip IS NOT NULL THEN 'process' END AS matched_on,
    coalesce(l.longitude, p.longitude) AS longitude, coalesce(l.latitude, p.latitude) AS latitude
FROM loaded_corporations
LEFT JOIN known l ON l.line = location_address_1 AND l.code = location_zip
LEFT JOIN known p ON p.line = dos_process_address_1 AND p.code = dos_process_zip
