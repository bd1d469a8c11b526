-- The periods during which each updated license had each status.
WITH exports AS (
    SELECT license_number, exported_at, first(license_status ORDER BY update_id DESC) AS license_status
    FROM license_versions
    WHERE update_id IS NOT NULL AND trim(license_number, ' ') <> ''
    GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY license_number ORDER BY exported_at)
        - row_number() OVER (PARTITION BY license_number, license_status ORDER BY exported_at) AS island
    FROM exports
), runs AS (
    SELECT license_number, license_status, island, min(exported_at) AS valid_from, count(*) AS n_exports
    FROM islands
    GROUP BY ALL
)
SELECT license_number, (row_number() OVER in_order)::INTEGER AS version, license_status, valid_from,
    lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current, n_exports
FROM runs
WINDOW in_order AS (PARTITION BY license_number ORDER BY valid_from)
