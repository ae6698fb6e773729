-- Environment of the covering rule with the highest seq; uncovered rows keep theirs.
SELECT s.id, s.mac, s.mac_hash, s.rssi, make_timestamp(epoch_us(s.ts)) AS ts, s.name, s.distance, s.service_uuid, s.manufacturer_data,
       coalesce((SELECT arg_max(r.environment, r.seq) FROM environment_rules r
                 WHERE r.start_ts <= s.ts AND s.ts <= r.end_ts), s.environment) AS environment,
       s.sensor_id
FROM sightings s
