-- Missing values, placeholders, variety and length of every snapshot column.
WITH cells AS (
    SELECT 'raw_footprints' AS table_name, *
    FROM raw_footprints UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_landmarks', * FROM raw_landmarks UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_licenses', * FROM raw_licenses UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_sbs', * FROM raw_sbs UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_food_stores', *
    FROM raw_food_stores UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_corporations', *
    FROM raw_corporations UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT table_name, name AS column_name, count(*) AS n_rows,
    count(*) FILTER (value IS NULL OR value = '') AS n_missing,
    count(*) FILTER (regexp_full_match(value, ' +')) AS n_blank,
    count(*) FILTER (value IN ('0', 'Not determined')) AS n_placeholder,
    count(DISTINCT nullif(value, '')) AS n_distinct,
    max(length(nullif(value, '')))::INTEGER AS max_length
FROM cells
GROUP BY ALL
