-- The counts that a full refresh reports, by table.
WITH counts AS (
    SELECT unnest(['building_footprints', 'building_footprints_centroids']) AS table_name,
        count(*) AS num_buildings
    FROM loaded_footprints
    UNION ALL BY NAME
    SELECT unnest(['landmarks', 'landmark_centroids']) AS table_name, count(*) AS num_landmarks FROM loaded_landmarks
    UNION ALL BY NAME
    SELECT 'sbs_certified_businesses' AS table_name, count(*) AS num_businesses FROM loaded_certified
    UNION ALL BY NAME
    SELECT 'active_corporations' AS table_name, count(*) AS num_corporations FROM loaded_corporations
    UNION ALL BY NAME
    SELECT 'issued_licenses' AS table_name, count(*) AS num_licenses, count(geometry) AS num_geocoded,
        count(*) FILTER (license_status = 'Active') AS num_active
    FROM loaded_licenses
    UNION ALL BY NAME
    SELECT 'retail_food_stores' AS table_name, count(*) AS num_stores, count(geometry) AS num_geocoded
    FROM loaded_food_stores
    UNION ALL BY NAME
    SELECT 'osm_businesses' AS table_name, count(*) AS num_elements, count(name) AS num_named,
        nullif(count(COLUMNS('^(amenity|shop|tourism|craft|office|leisure)$')), 0) AS "tag_\1"
    FROM loaded_places
    UNION ALL BY NAME
    SELECT 'derived_businesses' AS table_name, count(*) AS num_businesses, count(geometry) AS num_geocoded,
        count(fit_category) AS num_with_fit_category, count(DISTINCT source) AS num_sources
    FROM derived_businesses
    UNION ALL BY NAME
    SELECT 'derived_buildings' AS table_name, count(*) AS num_buildings,
        count(*) FILTER (is_landmark) AS buildings_with_landmark,
        count(*) FILTER (has_sbs_business) AS buildings_with_sbs
    FROM derived_buildings
)
FROM counts UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (table_name))))
UNION ALL SELECT 'derived_businesses', 'source_' || source, count(*) FROM derived_businesses GROUP BY source
UNION ALL SELECT 'derived_businesses', 'fit_' || fit_category, count(*) FROM derived_businesses GROUP BY fit_category
