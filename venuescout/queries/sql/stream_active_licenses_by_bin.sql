-- Active licenses per building before and after streaming the license updates.
WITH both_times AS (
    SELECT bin, license_status, true AS is_start FROM loaded_licenses
    UNION ALL SELECT bin, license_status, false FROM upsert_licenses
)
SELECT bin, count(*) FILTER (is_start) AS active_at_start, count(*) FILTER (NOT is_start) AS active_now,
    active_now = 0 AS went_dark
FROM both_times
WHERE license_status = 'Active' AND trim(bin, ' ') <> ''
GROUP BY bin
