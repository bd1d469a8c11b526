-- The located elements of the extract and of the replies. The former have no response_id.
WITH located AS (
    SELECT *, if(type = 'node', lat, center.lat) AS latitude, if(type = 'node', lon, center.lon) AS longitude,
        list_filter(map_entries(tags), lambda t: NOT list_contains([
            'name', 'amenity', 'shop', 'tourism', 'craft', 'office', 'leisure', 'cuisine', 'brand',
            'opening_hours', 'phone', 'website', 'addr:street', 'addr:housenumber', 'addr:city', 'addr:postcode'
        ], t.key)) AS others
    FROM (FROM osm_elements UNION ALL BY NAME FROM reply_elements)
)
SELECT {'x': longitude, 'y': latitude} AS geometry, coalesce(type, '') AS osm_type, id AS osm_id,
    tags['name'] AS name, tags['amenity'] AS amenity, tags['shop'] AS shop, tags['tourism'] AS tourism,
    tags['craft'] AS craft, tags['office'] AS office, tags['leisure'] AS leisure, tags['cuisine'] AS cuisine,
    tags['brand'] AS brand, tags['opening_hours'] AS opening_hours, tags['phone'] AS phone,
    tags['website'] AS website, tags['addr:street'] AS addr_street,
    tags['addr:housenumber'] AS addr_housenumber, tags['addr:city'] AS addr_city,
    tags['addr:postcode'] AS addr_postcode,
    CASE WHEN len(others) > 0 THEN to_json(map_from_entries(others))::VARCHAR END AS other_tags,
    latitude, longitude, fetched_at, response_id, element_index, tags
FROM located
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
