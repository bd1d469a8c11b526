-- One venue document per occupied footprint.
WITH cleaned AS (
    SELECT objectid, nullif(nullif(regexp_replace(COLUMNS([
        'name', 'construction_year', 'historic_districts', 'landmark_styles', 'landmark_architects',
        'landmark_materials', 'landmark_original_uses', 'sbs_business_names', 'sbs_certification_types'
    ]), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), ''), '0')
    FROM derived_buildings
)
SELECT objectid, coalesce(c.name, lead_name, 'BIN ' || bin) AS name, bin, base_bbl AS bbl,
    MAP {'1': 'MANHATTAN', '2': 'BRONX', '3': 'BROOKLYN', '4': 'QUEENS', '5': 'STATEN ISLAND'}[base_bbl[1]]
        AS borough,
    'New York' AS city, 'NY' AS state, centroid_y AS latitude, centroid_x AS longitude, c.construction_year,
    height_roof, ground_elevation, shape_area, is_landmark, is_individual_landmark,
    c.historic_districts AS historic_district, c.landmark_styles AS style_primary,
    c.landmark_architects AS architect_builder, c.landmark_materials AS material_primary,
    c.landmark_original_uses AS original_use, landmark_entry_count, has_sbs_business, sbs_business_count,
    c.sbs_business_names, c.sbs_certification_types, primary_subcategory, best_fit_category, business_count,
    contained_businesses
FROM derived_buildings JOIN cleaned c USING (objectid) JOIN businesses_by_bin USING (bin)
