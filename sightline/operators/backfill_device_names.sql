-- Names overwritten from the dictionary (highest seq per address wins).
WITH n AS (SELECT mac, arg_max(name, seq) AS name FROM device_names GROUP BY mac)
SELECT s.id, s.mac, s.mac_hash, s.rssi, make_timestamp(epoch_us(s.ts)) AS ts, coalesce(n.name, s.name) AS name, s.distance,
       s.service_uuid, s.manufacturer_data, s.environment, s.sensor_id
FROM sightings s LEFT JOIN n ON n.mac = s.mac
