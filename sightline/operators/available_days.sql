-- UTC days with data.
SELECT DISTINCT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day FROM sightings ORDER BY day
