-- Twenty venues per borough and tier to check by hand, the same on every run.
SELECT objectid, name, bin, borough, best_fit_category,
    (row_number() OVER (stratum ORDER BY sha256('review:' || objectid)))::INTEGER AS draw,
    count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 20) AS weight
FROM export_venues
WINDOW stratum AS (PARTITION BY borough, best_fit_category)
QUALIFY draw <= 20
