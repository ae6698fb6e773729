-- Devices ever seen stronger than -30 dBm.
SELECT DISTINCT mac_hash FROM sightings WHERE rssi > -30 ORDER BY mac_hash
