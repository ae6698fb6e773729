-- Salted device keys where an address is present.
SELECT id, mac, CASE WHEN mac <> '' THEN sha256(mac || 'k7-fleet-salt') ELSE mac_hash END AS mac_hash,
       rssi, make_timestamp(epoch_us(ts)) AS ts, name, distance, service_uuid, manufacturer_data, environment, sensor_id
FROM sightings
