-- Stored elements of the distinct uploads, with ids payload_id * 65536 + position.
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
      END AS reason FROM x)
SELECT payload_id * 65536 + pos AS id, '' AS mac, el->>'mac_hash' AS mac_hash,
       CAST(trunc(CAST(el->>'rssi' AS DOUBLE)) AS INTEGER) AS rssi, make_timestamp(epoch_us(received_at)) AS ts, el->>'name' AS name,
       CAST(el->>'distance' AS DOUBLE) AS distance, coalesce(el->>'service_uuid', '') AS service_uuid,
       coalesce(el->>'manufacturer_data', '') AS manufacturer_data,
       CASE WHEN json_type(el, '$.environment') IS NULL THEN ''
            WHEN json_type(el, '$.environment') = 'NULL' THEN NULL ELSE el->>'environment' END AS environment,
       sensor_id
FROM v WHERE reason IS NULL
