-- Scan rows at or above the threshold their sensor had at scan end (latest change, highest seq on ties).
WITH snap AS (SELECT sensor_id, scan_ts, mac_hash, id, rssi, ts, name FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, scan_ts, mac_hash ORDER BY ts, id) AS rn
  FROM (SELECT *, make_timestamp((epoch_us(ts) // 5000000) * 5000000) AS scan_ts FROM sightings)) WHERE rn = 1),
c AS (SELECT sensor_id, ts, arg_max(threshold, seq) AS threshold FROM threshold_changes GROUP BY 1, 2),
t AS (
  SELECT s.*, coalesce((SELECT arg_max(c.threshold, c.ts) FROM c
                        WHERE c.sensor_id = s.sensor_id AND c.ts <= s.scan_ts + INTERVAL 5 SECOND), -80) AS threshold
  FROM snap s)
SELECT sensor_id, scan_ts, mac_hash, rssi, CAST(threshold AS INTEGER) AS threshold FROM t WHERE rssi >= threshold
