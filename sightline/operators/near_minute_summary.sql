-- Count and peak per minute and device of readings stronger than -30 dBm.
SELECT make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS minute, mac_hash, name, environment, count(*) AS count, max(rssi) AS max_rssi
FROM sightings
WHERE rssi > -30
GROUP BY 1, 2, 3, 4
ORDER BY minute DESC, mac_hash
