-- The buildings that a corrected category or point would turn into venues: a list to check by hand.
WITH overlooked AS (
    SELECT source, source_id, longitude, latitude, 'spelling' AS reason
    FROM businesses_in_boundary JOIN unlisted_subcategories USING (source, subcategory)
    WHERE near_miss IS NOT NULL
    UNION ALL
    SELECT source, source_id, longitude, latitude, 'masked_tag'
    FROM businesses_in_boundary JOIN masked_tag_candidates ON source = 'osm' AND source_id = osm_type || '/' || osm_id
), found AS (
    SELECT footprint_bin AS bin, source, source_id, reason
    FROM overlooked JOIN points_in_footprints USING (longitude, latitude)
    UNION SELECT bin, source, source_id, 'point_outside' FROM snap_to_nearest_footprint
)
FROM found WHERE bin IS NOT NULL AND bin NOT IN (SELECT footprint_bin FROM housed_candidates)
