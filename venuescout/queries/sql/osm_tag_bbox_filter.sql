-- The businesses and amenities of the map extract that lie in the state, each once.
SELECT DISTINCT osm_type, osm_id, latitude, longitude,
    [k FOR k IN ['amenity', 'shop', 'tourism', 'craft', 'office', 'leisure'] IF tags[k] IS NOT NULL] AS matched_keys
FROM place_versions
WHERE response_id IS NULL AND latitude BETWEEN 40.477 AND 45.016 AND longitude BETWEEN -79.763 AND -71.856
    AND len(matched_keys) > 0
