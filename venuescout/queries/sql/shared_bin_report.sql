-- The BINs that several footprints share, and how much each inflates the export.
SELECT bin, count(*) AS n_footprints, count(DISTINCT base_bbl) AS n_lots,
    regexp_full_match(bin, '[0-9]000000') AS is_placeholder,
    count(*) FILTER (objectid IN (SELECT objectid FROM housed_candidates)) AS n_occupied,
    coalesce(min(b.business_count), 0) AS business_count, coalesce(sum(b.business_count), 0)::BIGINT AS exported_entries
FROM loaded_footprints LEFT JOIN businesses_by_bin b USING (bin)
WHERE bin IS NOT NULL
GROUP BY bin
HAVING count(*) > 1
