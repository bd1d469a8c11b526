-- The licenses in force at the start of each month, by borough and category.
WITH dated AS (
    SELECT borough, business_category, try_strptime(initial_issuance_date, '%m/%d/%Y') AS issued,
        try_strptime(expiration_date, '%m/%d/%Y') AS expires
    FROM loaded_licenses
    WHERE regexp_full_match(initial_issuance_date, '\d\d/\d\d/\d{4}')
        AND regexp_full_match(expiration_date, '\d\d/\d\d/\d{4}')
), months AS (
    SELECT *,
        unnest(generate_series(date_trunc('month', issued), TIMESTAMP '2026-04-01', INTERVAL 1 MONTH)) AS month
    FROM dated
    WHERE year(issued) > 0
)
SELECT borough, business_category, month::DATE AS month_start, count(*) AS n_licenses
FROM months
WHERE month BETWEEN issued AND expires
GROUP BY ALL
