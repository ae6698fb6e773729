-- The legacy dump, one row per id, in the current layout.
SELECT id, mac, '' AS mac_hash, rssi, make_timestamp(epoch_us(timestamp)) AS ts, name, CAST(0.0 AS DOUBLE) AS distance, service_uuid,
         manufacturer_data, CAST(NULL AS VARCHAR) AS environment, CAST(NULL AS VARCHAR) AS sensor_id
  FROM (SELECT DISTINCT ON (id) * FROM sightings_v1)
