-- Newest-first points per device of the graph day; devices with a reading above -50 dBm show none.
SELECT mac_hash, make_timestamp(epoch_us(max(ts))) AS last_seen,
       CASE WHEN max(rssi) > -50 THEN []
            ELSE list(struct_pack(ts := make_timestamp(epoch_us(ts)), rssi := rssi) ORDER BY ts DESC, id DESC) END AS points
FROM sightings WHERE ts BETWEEN TIMESTAMPTZ '2025-02-12 00:00:00+00' AND TIMESTAMPTZ '2025-02-12 23:59:59+00'
GROUP BY 1
ORDER BY last_seen DESC
