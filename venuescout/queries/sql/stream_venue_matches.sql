-- The buildings that hold a candidate after streaming the map's elements.
SELECT footprint_bin AS bin, count(DISTINCT source_id) AS n_businesses, min(fit_category) AS best_fit_category,
    list_sort(list(DISTINCT subcategory)) AS subcategories
FROM housed_candidates
WHERE source = 'osm'
GROUP BY footprint_bin
