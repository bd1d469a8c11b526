-- Every located map element in the shared business schema.
SELECT geometry, 'osm' AS source, osm_type || '/' || osm_id AS source_id, name, NULL::VARCHAR AS dba_name,
    ['amenity', 'retail', 'tourism', 'craft', 'office', 'leisure'][chosen] AS category,
    kinds[chosen] AS subcategory, concat_ws(' ', addr_housenumber, addr_street) AS address_street,
    addr_city AS address_city, NULL::VARCHAR AS address_state, addr_postcode AS address_zip,
    NULL::VARCHAR AS borough, phone, website, latitude, longitude, NULL::VARCHAR AS bin, NULL::VARCHAR AS bbl
FROM (
    SELECT *, [amenity, shop, tourism, craft, office, leisure] AS kinds,
        list_position([kind IS NOT NULL FOR kind IN kinds], true) AS chosen
    FROM loaded_places
)
