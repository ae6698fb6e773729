-- Passing devices of each scan ranked strongest first, ties by key, with distance.
WITH snap AS (SELECT sensor_id, scan_ts, mac_hash, id, rssi, ts, name FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, scan_ts, mac_hash ORDER BY ts, id) AS rn
  FROM (SELECT *, make_timestamp((epoch_us(ts) // 5000000) * 5000000) AS scan_ts FROM sightings)) WHERE rn = 1)
SELECT sensor_id, scan_ts,
       CAST(row_number() OVER (PARTITION BY sensor_id, scan_ts ORDER BY rssi DESC, mac_hash) AS INTEGER) AS rank,
       mac_hash, rssi, pow(10.0, (-60.0 - rssi) / 20.0) AS distance
FROM snap WHERE rssi >= -80
