-- Whether the BIN on each license and certification is that of the building around its point.
WITH around AS (
    SELECT longitude, latitude, list(footprint_bin) AS bins FROM points_in_footprints GROUP BY ALL
), judged AS (
    SELECT source, source_id, bin, bins, CASE
        WHEN geometry IS NULL THEN 'no_point'
        WHEN bins IS NULL THEN 'no_footprint'
        WHEN coalesce(trim(bin, ' '), '') = '' THEN 'not_declared'
        WHEN list_contains(bins, bin) THEN 'agrees'
        ELSE 'differs'
    END AS verdict
    FROM conform_businesses LEFT JOIN around USING (longitude, latitude)
    WHERE source IN ('dca_license', 'sbs_certified')
)
SELECT source, source_id, bin AS declared_bin, coalesce(len(bins), 0) AS n_footprints,
    if(verdict = 'agrees', bin, list_min(bins)) AS found_bin, verdict
FROM judged
