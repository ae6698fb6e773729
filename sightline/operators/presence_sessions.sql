-- Sessions per sensor of readings at or above -80 dBm; a gap over 5 s starts a new one.
WITH k AS (SELECT sensor_id, ts FROM sightings WHERE rssi >= -80),
g AS (SELECT sensor_id, ts,
             CASE WHEN lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) IS NULL
                    OR ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) > INTERVAL 5 SECOND
                  THEN 1 ELSE 0 END AS new_session
      FROM k),
s AS (SELECT sensor_id, ts, sum(new_session) OVER (PARTITION BY sensor_id ORDER BY ts
                                                   ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT sensor_id, make_timestamp(epoch_us(min(ts))) AS start_ts,
       make_timestamp(epoch_us(max(ts)) + 5000000) AS end_ts, count(*) AS count
FROM s GROUP BY sensor_id, session
