-- 5-second min, max and mean signal per normalized name of rows matching 'apple' in the report range.
SELECT coalesce(nullif(name, ''), 'Others') AS name, make_timestamp((epoch_us(ts) // 5000000) * 5000000) AS bucket,
       min(rssi) AS min_rssi, max(rssi) AS max_rssi, avg(rssi) AS avg_rssi
FROM sightings
WHERE ts BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-04-30 23:59:59+00' AND contains(lower(name), 'apple')
GROUP BY 1, 2
ORDER BY 1, 2
