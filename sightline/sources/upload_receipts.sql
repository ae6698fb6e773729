-- One receipt per distinct upload: status, stored count and ascending ids.
WITH u AS (SELECT DISTINCT ON (payload_id) * FROM uploads),
o AS (SELECT * FROM u WHERE json_valid(body) AND json_type(body) = 'OBJECT'
        AND json_type(body, '$.devices') = 'ARRAY' AND json_array_length(body, '$.devices') <= 65536),
x AS (SELECT payload_id, sensor_id, received_at, pos, json_extract(body, '$.devices[' || pos || ']') AS el
      FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.devices') AS BIGINT))) AS pos FROM o)),
v AS (SELECT *, CASE
        WHEN json_type(el) <> 'OBJECT' THEN 'not an object'
        WHEN json_type(el, '$.mac_hash') IS DISTINCT FROM 'VARCHAR' THEN 'bad mac_hash'
        WHEN json_type(el, '$.name') IS DISTINCT FROM 'VARCHAR' THEN 'bad name'
        WHEN json_type(el, '$.rssi') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') OR json_type(el, '$.rssi') IS NULL
             OR TRY_CAST(trunc(TRY_CAST(el->>'rssi' AS DOUBLE)) AS INTEGER) IS NULL THEN 'bad rssi'
        WHEN json_type(el, '$.distance') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(el, '$.distance') IS NULL
             THEN 'bad distance'
        WHEN json_type(el, '$.service_uuid') = 'NULL' THEN 'null service_uuid'
        WHEN json_type(el, '$.manufacturer_data') = 'NULL' THEN 'null manufacturer_data'
      END AS reason FROM x),
s AS (SELECT payload_id, count(*) FILTER (WHERE reason IS NULL) AS kept, count(*) FILTER (WHERE reason IS NOT NULL) AS bad,
             list(payload_id * 65536 + pos ORDER BY pos) FILTER (WHERE reason IS NULL) AS ids
      FROM v GROUP BY payload_id)
SELECT u.payload_id,
       CASE WHEN NOT json_valid(u.body) OR json_type(u.body) <> 'OBJECT'
                 OR (json_type(u.body, '$.devices') IS NOT NULL AND (json_type(u.body, '$.devices') <> 'ARRAY'
                     OR json_array_length(u.body, '$.devices') > 65536)) OR (s.bad > 0 AND s.kept = 0) THEN 'error'
            WHEN s.bad > 0 THEN 'partial' ELSE 'success' END AS status,
       coalesce(s.kept, 0) AS count, coalesce(s.ids, []) AS ids
FROM u LEFT JOIN s USING (payload_id)
