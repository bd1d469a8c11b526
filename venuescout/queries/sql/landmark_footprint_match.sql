-- Landmark status by building number against landmark status by location.
WITH entries AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, bin, centroid_x AS longitude, centroid_y AS latitude FROM landmark_centroids
), by_number AS (
    SELECT objectid, entry, true AS has_number
    FROM entries JOIN loaded_footprints USING (bin)
    WHERE trim(bin, ' ') <> ''
), by_place AS (
    SELECT objectid, entry, true AS has_place FROM entries JOIN points_in_footprints USING (longitude, latitude)
)
SELECT objectid, bin, count(has_number) AS n_by_number, count(has_place) AS n_by_place,
    count(has_number AND has_place) AS n_by_both
FROM (FROM by_number FULL JOIN by_place USING (objectid, entry)) JOIN loaded_footprints USING (objectid)
GROUP BY ALL
