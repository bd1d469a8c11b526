-- The counts by which a published export is reconciled with its tables.
SELECT (SELECT count(*) FROM derived_buildings) AS num_buildings,
    (SELECT count(*) FROM housed_candidates) AS num_matches,
    count(*) AS num_venues, count(*) FILTER (business_count > 0) AS num_with_businesses,
    count(*) FILTER (is_landmark) AS num_landmarks,
    coalesce(sum(len(contained_businesses)), 0)::BIGINT AS num_listed_businesses
FROM export_venues
