-- The shortest travel time that reaches each venue.
SELECT objectid, bin, best_fit_category,
    min(TRY_CAST(regexp_extract(file_name, '^([369]0)_minute\.geojson$', 1) AS INTEGER)) AS minutes
FROM export_venues LEFT JOIN points_in_boundaries USING (longitude, latitude)
GROUP BY ALL
