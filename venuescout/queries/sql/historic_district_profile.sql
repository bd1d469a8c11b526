-- The size, age, prevailing style and venues of each historic district.
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY historic_district, style_primary) AS of_this_style,
        bin IN (SELECT footprint_bin FROM housed_candidates) AS is_venue
    FROM loaded_landmarks
    WHERE NOT regexp_full_match(historic_district, ' *|0')
)
SELECT historic_district, count(*) AS n_entries, count(DISTINCT bin) FILTER (trim(bin, ' ') <> '') AS n_bins,
    count(DISTINCT bin) FILTER (trim(bin, ' ') <> '' AND is_venue) AS n_venue_bins,
    first(style_primary ORDER BY of_this_style DESC, style_primary)
        FILTER (NOT regexp_full_match(style_primary, ' *|0|Not determined')) AS top_style,
    median(TRY_CAST(date_low AS DOUBLE)) FILTER (regexp_full_match(date_low, '\d{4}')) AS median_year
FROM entries
GROUP BY historic_district
