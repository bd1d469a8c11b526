-- How many rows of each registry survive each stage from raw file to building.
WITH delivered AS (
    SELECT 'osm' AS source, count(*) AS n_raw FROM osm_elements
    UNION ALL SELECT 'dca_license', count(*) FROM raw_licenses
    UNION ALL SELECT 'retail_food', count(*) FROM raw_food_stores
    UNION ALL SELECT 'sbs_certified', count(*) FROM raw_sbs
), listed AS (
    FROM businesses_in_boundary SEMI JOIN fit_tiers USING (subcategory)
), housed AS (
    FROM listed SEMI JOIN housed_candidates USING (longitude, latitude)
)
SELECT source, n_raw,
    (SELECT count(*) FROM conform_businesses b WHERE b.source = d.source) AS n_loaded,
    (SELECT count(geometry) FROM conform_businesses b WHERE b.source = d.source) AS n_geocoded,
    (SELECT count(*) FROM businesses_in_boundary b WHERE b.source = d.source) AS n_in_boundary,
    (SELECT count(*) FROM listed b WHERE b.source = d.source) AS n_listed,
    (SELECT count(*) FROM housed b WHERE b.source = d.source) AS n_housed
FROM delivered d
