-- First reading per sensor, 5-second scan and device.
SELECT sensor_id, scan_ts, mac_hash, id, rssi, make_timestamp(epoch_us(ts)) AS ts, name FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, scan_ts, mac_hash ORDER BY ts, id) AS rn
  FROM (SELECT *, make_timestamp((epoch_us(ts) // 5000000) * 5000000) AS scan_ts FROM sightings)) WHERE rn = 1
