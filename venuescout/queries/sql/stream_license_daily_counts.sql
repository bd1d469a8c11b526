-- Updates, and late ones, per day, borough and status after streaming the license updates.
SELECT make_timestamp(epoch_us(exported_at))::DATE AS export_day, nullif(borough, '') AS borough,
    nullif(license_status, '') AS license_status, count(DISTINCT update_id) AS n_updates,
    count(DISTINCT update_id) FILTER (epoch_us(received_at) - epoch_us(exported_at) > 86400e6) AS n_late
FROM license_updates
GROUP BY ALL
