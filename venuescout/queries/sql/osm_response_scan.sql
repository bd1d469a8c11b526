-- One row per element of the map service's good replies.
SELECT response_id, element_index, fetched_at, type AS osm_type, id AS osm_id, lat, lon,
    center.lat AS center_lat, center.lon AS center_lon, coalesce(list_sort(map_entries(tags)), []) AS tags
FROM reply_elements
