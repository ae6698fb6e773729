-- Zero-filled cells of the minute-by-name presence table, shifted by 2 hours.
WITH p AS (
  SELECT minute, name, count(DISTINCT sec) AS seconds
  FROM (SELECT make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS minute, name, epoch_us(ts) // 1000000 AS sec
        FROM sightings WHERE contains(lower(name), 'apple'))
  GROUP BY 1, 2
), a AS (
  SELECT make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS minute, count(DISTINCT epoch_us(ts) // 1000000) AS active_seconds
  FROM sightings GROUP BY 1
), m AS (SELECT DISTINCT minute FROM p), n AS (SELECT DISTINCT name FROM p)
SELECT m.minute + INTERVAL 2 HOUR AS local_minute, n.name, coalesce(p.seconds, 0) AS seconds, a.active_seconds
FROM m CROSS JOIN n
LEFT JOIN p ON p.minute = m.minute AND p.name = n.name
LEFT JOIN a ON a.minute = m.minute
ORDER BY local_minute, n.name
