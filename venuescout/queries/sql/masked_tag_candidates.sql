-- The places whose suitable category tag is hidden by an earlier one.
WITH tags AS (
    SELECT osm_type, osm_id, name, unnest(range(6)) AS position,
        unnest(['amenity', 'shop', 'tourism', 'craft', 'office', 'leisure']) AS key,
        unnest([amenity, shop, tourism, craft, office, leisure]) AS subcategory
    FROM loaded_places
)
SELECT osm_type, osm_id, name, arg_min(key, position) AS first_key, arg_min(subcategory, position) AS first_value,
    arg_min(key, position) FILTER (fit_category IS NOT NULL) AS masked_key,
    arg_min(subcategory, position) FILTER (fit_category IS NOT NULL) AS masked_value,
    arg_min(fit_category, position) AS fit_category
FROM tags LEFT JOIN fit_tiers USING (subcategory)
WHERE subcategory IS NOT NULL
GROUP BY osm_type, osm_id, name
HAVING first_key <> masked_key
