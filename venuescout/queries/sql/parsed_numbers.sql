-- Every text of a numeric column that is a finite number, as written or without its commas.
WITH written AS (
    SELECT unnest([shape_area, ground_elevation, height_roof, length]) AS text FROM raw_footprints
    UNION SELECT unnest([shape_leng, shape_area]) FROM raw_landmarks
    UNION SELECT unnest([latitude, longitude]) FROM raw_licenses
    UNION SELECT unnest([latitude, longitude]) FROM license_updates
    UNION SELECT unnest([latitude, longitude]) FROM raw_sbs
    UNION SELECT square_footage FROM raw_food_stores
)
SELECT text, TRY_CAST(trim(replace(text, ',', '')) AS DOUBLE) AS number, contains(text, ',') AS is_grouped
FROM written
WHERE regexp_full_match(replace(text, ',', ''), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(number)
