-- First and last time shown by the weak-only device graph of the graph day.
WITH r AS (SELECT mac_hash, max(rssi) AS peak FROM sightings WHERE ts BETWEEN TIMESTAMPTZ '2025-02-12 00:00:00+00' AND TIMESTAMPTZ '2025-02-12 23:59:59+00' GROUP BY 1)
SELECT make_timestamp(epoch_us(min(s.ts))) AS min_ts, make_timestamp(epoch_us(max(s.ts))) AS max_ts
FROM sightings s JOIN r USING (mac_hash)
WHERE s.ts BETWEEN TIMESTAMPTZ '2025-02-12 00:00:00+00' AND TIMESTAMPTZ '2025-02-12 23:59:59+00' AND r.peak <= -50
