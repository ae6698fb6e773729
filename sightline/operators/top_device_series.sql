-- In-range readings of the top two devices, oldest first.
WITH t AS (SELECT mac_hash, max(rssi) AS max_rssi FROM sightings WHERE ts BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-04-30 23:59:59+00'
           GROUP BY 1 ORDER BY max_rssi DESC, mac_hash LIMIT 2)
SELECT s.mac_hash, t.max_rssi, make_timestamp(epoch_us(s.ts)) AS ts, s.rssi
FROM sightings s JOIN t USING (mac_hash)
WHERE s.ts BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-04-30 23:59:59+00'
ORDER BY s.ts, s.id
