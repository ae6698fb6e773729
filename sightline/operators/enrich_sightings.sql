-- All enrichments: salted key, dictionary name, rule environment, recalibrated distance and vendor.
WITH reg AS (SELECT oui, arg_max(vendor, line_no) AS vendor FROM (
  SELECT line_no,
         replace(lower(regexp_replace(split_part(value, '(hex)', 1), '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g')), '-', ':') AS oui,
         regexp_replace(split_part(value, '(hex)', 2), '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS vendor
  FROM registry_lines WHERE contains(value, '(hex)'))
GROUP BY oui),
n AS (SELECT mac, arg_max(name, seq) AS name FROM device_names GROUP BY mac)
SELECT s.id, s.mac, CASE WHEN s.mac <> '' THEN sha256(s.mac || 'k7-fleet-salt') ELSE s.mac_hash END AS mac_hash,
       s.rssi, make_timestamp(epoch_us(s.ts)) AS ts, coalesce(n.name, s.name) AS name, pow(10.0, (-60.0 - s.rssi) / 20.0) AS distance,
       s.service_uuid, s.manufacturer_data,
       coalesce((SELECT arg_max(r.environment, r.seq) FROM environment_rules r
                 WHERE r.start_ts <= s.ts AND s.ts <= r.end_ts), s.environment) AS environment,
       s.sensor_id,
       CASE WHEN s.mac = '' THEN 'Unbekannt' ELSE coalesce(reg.vendor, 'Unbekannt') END AS vendor
FROM sightings s
LEFT JOIN n ON n.mac = s.mac
LEFT JOIN reg ON reg.oui = array_to_string(list_slice(string_split(lower(s.mac), ':'), 1, 3), ':')
