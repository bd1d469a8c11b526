-- The stored licenses after merging the later exports into them.
SELECT * EXCLUDE (exported_at)
FROM license_versions
WHERE update_id IS NULL OR trim(license_number, ' ') <> ''
WINDOW license AS (PARTITION BY license_number)
QUALIFY count(update_id) OVER license = 0
    OR row_number() OVER (license ORDER BY exported_at DESC NULLS LAST, update_id DESC) = 1
