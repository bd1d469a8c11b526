-- The landmark entries of each building, as sorted lists.
WITH entries AS (
    FROM loaded_landmarks WHERE trim(bin, ' ') <> ''
), traits AS (
    SELECT DISTINCT bin, trait, value
    FROM entries
    UNPIVOT (value FOR trait IN (historic_district, style_primary, architect_builder, material_primary, use_original))
    WHERE NOT regexp_full_match(value, if(trait = 'historic_district', ' *|0', ' *|0|Not determined'))
), lists AS (
    SELECT bin, map(list(trait), list(text)) AS listed
    FROM (SELECT bin, trait, string_agg(value, '; ' ORDER BY value) AS text FROM traits GROUP BY ALL)
    GROUP BY bin
), counts AS (
    SELECT bin, count(nullif(landmark_original, '0')) > 0 AS is_individual_landmark, count(*) AS landmark_entry_count
    FROM entries
    GROUP BY bin
)
SELECT bin, true AS is_landmark, listed['historic_district'] AS historic_districts,
    listed['style_primary'] AS landmark_styles, listed['architect_builder'] AS landmark_architects,
    listed['material_primary'] AS landmark_materials, listed['use_original'] AS landmark_original_uses,
    is_individual_landmark, landmark_entry_count
FROM counts LEFT JOIN lists USING (bin)
