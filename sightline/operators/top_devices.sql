-- The two devices with the highest peak signal in the report range.
SELECT mac_hash, max(rssi) AS max_rssi FROM sightings WHERE ts BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-04-30 23:59:59+00'
GROUP BY 1 ORDER BY max_rssi DESC, mac_hash LIMIT 2
