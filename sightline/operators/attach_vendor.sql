-- Vendor of each sighting from the first three address parts; Unbekannt when unknown or blank.
WITH reg AS (SELECT oui, arg_max(vendor, line_no) AS vendor FROM (
  SELECT line_no,
         replace(lower(regexp_replace(split_part(value, '(hex)', 1), '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g')), '-', ':') AS oui,
         regexp_replace(split_part(value, '(hex)', 2), '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS vendor
  FROM registry_lines WHERE contains(value, '(hex)'))
GROUP BY oui)
SELECT s.id, CASE WHEN s.mac = '' THEN 'Unbekannt' ELSE coalesce(reg.vendor, 'Unbekannt') END AS vendor
FROM sightings s
LEFT JOIN reg ON reg.oui = array_to_string(list_slice(string_split(lower(s.mac), ':'), 1, 3), ':')
