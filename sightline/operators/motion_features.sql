-- Per device with at least 4 readings: slope of rssi on position (by whole second, then id), population spread, range.
WITH r AS (
  SELECT mac_hash, rssi,
         row_number() OVER (PARTITION BY mac_hash ORDER BY epoch_us(ts) // 1000000, id) - 1 AS x
  FROM sightings WHERE rssi IS NOT NULL AND mac IS NOT NULL)
SELECT mac_hash, regr_slope(rssi, x) AS slope, var_pop(rssi) AS variance, stddev_pop(rssi) AS std_dev,
       CAST(max(rssi) - min(rssi) AS INTEGER) AS rssi_range
FROM r GROUP BY mac_hash HAVING count(*) >= 4
