-- Signal statistics per 5-second bucket, normalized name and environment.
SELECT make_timestamp((epoch_us(ts) // 5000000) * 5000000) AS bucket,
       coalesce(nullif(name, ''), 'Others') AS name,
       environment,
       avg(rssi) AS avg_rssi, min(rssi) AS min_rssi, max(rssi) AS max_rssi, count(*) AS count
FROM sightings
WHERE environment IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY bucket, name, environment
