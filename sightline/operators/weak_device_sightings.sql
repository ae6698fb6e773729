-- In-range rows of devices with no in-range reading above -50 dBm.
WITH r AS (SELECT mac_hash, rssi, name, ts FROM sightings WHERE ts BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-04-30 23:59:59+00')
SELECT mac_hash, rssi, name, make_timestamp(epoch_us(ts)) AS ts FROM r
WHERE NOT EXISTS (SELECT 1 FROM r AS s WHERE s.mac_hash = r.mac_hash AND s.rssi > -50)
