-- Dense, walkable clusters of venues that could host one joint event.
WITH RECURSIVE neighbors AS (
    FROM venue_neighbors WHERE meters <= 50
), cores AS (
    SELECT objectid FROM neighbors GROUP BY objectid HAVING count(*) >= 3
), reached AS (
    SELECT objectid AS start, objectid FROM cores
    UNION SELECT start, other FROM reached JOIN cores USING (objectid) JOIN neighbors USING (objectid)
), members AS (
    SELECT objectid, min(start) AS cluster_id, count(*) OVER (PARTITION BY min(start)) AS cluster_size
    FROM reached
    GROUP BY objectid
)
SELECT objectid,
    CASE WHEN objectid IN (FROM cores) THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END AS role,
    cluster_id, cluster_size
FROM located_venues LEFT JOIN members USING (objectid)
