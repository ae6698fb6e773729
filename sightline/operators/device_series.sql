-- Oldest-first points of each requested device on the graph day; empty list when none.
WITH d AS (SELECT DISTINCT unnest([
    '3ce91993d71dab1143159c47947c1aab78a7faf39dd7c647ea67e39f9f8aaf0c', '',
    '0000000000000000000000000000000000000000000000000000000000000000',
    '3ce91993d71dab1143159c47947c1aab78a7faf39dd7c647ea67e39f9f8aaf0c']) AS mac_hash),
s AS (SELECT mac_hash, list(struct_pack(ts := make_timestamp(epoch_us(ts)), rssi := rssi) ORDER BY ts, id) AS points
      FROM sightings WHERE ts BETWEEN TIMESTAMPTZ '2025-02-12 00:00:00+00' AND TIMESTAMPTZ '2025-02-12 23:59:59+00' GROUP BY 1)
SELECT d.mac_hash, coalesce(s.points, []) AS points FROM d LEFT JOIN s USING (mac_hash)
