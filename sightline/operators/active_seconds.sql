-- Distinct seconds per minute with any sighting.
SELECT make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS minute, count(DISTINCT epoch_us(ts) // 1000000) AS active_seconds
FROM sightings
GROUP BY 1
