-- Distinct seconds per minute of each exact name containing 'apple' (any case).
SELECT minute, name, count(DISTINCT sec) AS seconds
FROM (SELECT make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS minute, name, epoch_us(ts) // 1000000 AS sec
      FROM sightings WHERE contains(lower(name), 'apple'))
GROUP BY 1, 2
