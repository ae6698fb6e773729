-- Mean, Max and Min series per name of the signal bands, points in bucket order.
WITH b AS (
  SELECT coalesce(nullif(name, ''), 'Others') AS name, make_timestamp((epoch_us(ts) // 5000000) * 5000000) AS bucket,
         min(rssi) AS min_rssi, max(rssi) AS max_rssi, avg(rssi) AS avg_rssi
  FROM sightings
  WHERE ts BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-04-30 23:59:59+00' AND contains(lower(name), 'apple')
  GROUP BY 1, 2
), l AS (
  SELECT name, bucket, 'Mean' AS stat, CAST(avg_rssi AS DOUBLE) AS value FROM b
  UNION ALL SELECT name, bucket, 'Max', CAST(max_rssi AS DOUBLE) FROM b
  UNION ALL SELECT name, bucket, 'Min', CAST(min_rssi AS DOUBLE) FROM b
)
SELECT name, stat, name || ' (' || stat || ')' AS label,
       list(struct_pack(bucket := bucket, value := value) ORDER BY bucket) AS points
FROM l
GROUP BY name, stat
