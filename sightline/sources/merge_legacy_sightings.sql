-- Stored sightings plus upgraded legacy rows whose id is not stored.
WITH u AS (SELECT id, mac, '' AS mac_hash, rssi, make_timestamp(epoch_us(timestamp)) AS ts, name, CAST(0.0 AS DOUBLE) AS distance, service_uuid,
         manufacturer_data, CAST(NULL AS VARCHAR) AS environment, CAST(NULL AS VARCHAR) AS sensor_id
  FROM (SELECT DISTINCT ON (id) * FROM sightings_v1))
SELECT id, mac, mac_hash, rssi, make_timestamp(epoch_us(ts)) AS ts, name, distance, service_uuid, manufacturer_data, environment, sensor_id
FROM sightings
UNION ALL
SELECT * FROM u WHERE id NOT IN (SELECT id FROM sightings)
