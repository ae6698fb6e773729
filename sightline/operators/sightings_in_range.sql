-- Rows of the report range, newest first.
SELECT mac_hash, rssi, name, make_timestamp(epoch_us(ts)) AS ts FROM sightings WHERE ts BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-04-30 23:59:59+00' ORDER BY ts DESC
