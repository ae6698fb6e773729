-- Prefix-to-vendor dictionary from the registry's (hex) lines; the highest line_no wins.
SELECT oui, arg_max(vendor, line_no) AS vendor FROM (
  SELECT line_no,
         replace(lower(regexp_replace(split_part(value, '(hex)', 1), '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g')), '-', ':') AS oui,
         regexp_replace(split_part(value, '(hex)', 2), '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS vendor
  FROM registry_lines WHERE contains(value, '(hex)'))
GROUP BY oui
