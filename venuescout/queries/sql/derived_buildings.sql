-- Every footprint of a BIN that holds a candidate, with its centroid and the facts of that BIN.
SELECT * REPLACE (
    is_landmark IS TRUE AS is_landmark, is_individual_landmark IS TRUE AS is_individual_landmark,
    ifnull(landmark_entry_count, 0) AS landmark_entry_count, has_sbs_business IS TRUE AS has_sbs_business,
    ifnull(sbs_business_count, 0) AS sbs_business_count
)
FROM building_centroids LEFT JOIN landmarks_by_bin USING (bin) LEFT JOIN sbs_by_bin USING (bin)
WHERE bin IN (SELECT footprint_bin FROM housed_candidates)
