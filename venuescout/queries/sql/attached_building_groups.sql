-- The rows of buildings that share corners.
WITH RECURSIVE corners AS (
    SELECT DISTINCT objectid, unnest(flatten(flatten(geometry))) AS corner FROM loaded_footprints
), links AS (
    SELECT DISTINCT a.objectid, b.objectid AS other FROM corners a JOIN corners b USING (corner)
), reached AS (
    SELECT objectid AS start, objectid FROM links
    UNION SELECT start, other FROM reached JOIN links USING (objectid)
)
SELECT start AS objectid, min(r.objectid) AS group_id, count(*) AS n_footprints, count(DISTINCT bin) AS n_bins
FROM reached r JOIN loaded_footprints USING (objectid)
GROUP BY start
