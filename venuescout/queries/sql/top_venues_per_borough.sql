-- The 25 most promising venues of each borough.
WITH counts AS (
    SELECT objectid, count(*) FILTER (fit_category LIKE 'tier_1%') AS n_tier_1,
        count(*) FILTER (fit_category LIKE 'tier_2%') AS n_tier_2,
        count(*) FILTER (fit_category LIKE 'tier_3%') AS n_tier_3
    FROM (SELECT DISTINCT * FROM housed_candidates)
    GROUP BY objectid
)
SELECT borough, (
    row_number() OVER (PARTITION BY borough ORDER BY n_tier_1 DESC, n_tier_2 DESC, n_tier_3 DESC, objectid)
)::INTEGER AS place, objectid, name, bin, n_tier_1, n_tier_2, n_tier_3
FROM export_venues JOIN counts USING (objectid)
QUALIFY place <= 25
