-- Venues by borough, best tier and landmark status, with all subtotals.
SELECT grouping(borough, best_fit_category, is_landmark)::INTEGER AS level, borough, best_fit_category,
    is_landmark, count(*) AS n_venues, count(DISTINCT bin) AS n_bins,
    count(*) FILTER (has_sbs_business) AS n_with_sbs, avg(height_roof) FILTER (height_roof > 0) AS mean_height_roof
FROM export_venues
GROUP BY CUBE (borough, best_fit_category, is_landmark)
HAVING count(*) > 0
