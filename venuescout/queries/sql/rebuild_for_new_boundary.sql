-- Each footprint's business count under the 90-minute and the 60-minute boundary.
WITH counts AS (
    SELECT footprint_bin AS bin, count(*) FILTER (file_name = '90_minute.geojson') AS businesses_before,
        count(*) FILTER (file_name = '60_minute.geojson') AS businesses_after
    FROM conform_businesses
    JOIN fit_tiers USING (subcategory)
    JOIN points_in_boundaries USING (longitude, latitude)
    JOIN points_in_footprints USING (longitude, latitude)
    GROUP BY footprint_bin
)
SELECT objectid, bin, businesses_before, businesses_after,
    CASE 0 WHEN businesses_before THEN 'added' WHEN businesses_after THEN 'removed' ELSE 'kept' END AS change
FROM loaded_footprints JOIN counts USING (bin)
WHERE businesses_before + businesses_after > 0
