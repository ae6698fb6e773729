-- Seen and passing devices per scan.
WITH snap AS (SELECT sensor_id, scan_ts, mac_hash, id, rssi, ts, name FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, scan_ts, mac_hash ORDER BY ts, id) AS rn
  FROM (SELECT *, make_timestamp((epoch_us(ts) // 5000000) * 5000000) AS scan_ts FROM sightings)) WHERE rn = 1)
SELECT sensor_id, scan_ts, count(*) AS seen, count(*) FILTER (WHERE rssi >= -80) AS passing,
       count(*) FILTER (WHERE rssi >= -80) > 0 AS present
FROM snap GROUP BY 1, 2
