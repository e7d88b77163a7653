-- Responder rows located by the three-octet rule, by containment, both or neither.
WITH blocks AS (
  SELECT network, geoname_id, TRY_CAST(split_part(network, '/', 2) AS INTEGER) AS plen, CASE WHEN regexp_full_match(split_part(network, '/', 1), '[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}')
   AND list_bool_and(list_transform(string_split(split_part(network, '/', 1), '.'), lambda o: CAST(o AS INTEGER) <= 255))
  THEN CAST(string_split(split_part(network, '/', 1), '.')[1] AS BIGINT) * 16777216 + CAST(string_split(split_part(network, '/', 1), '.')[2] AS BIGINT) * 65536
     + CAST(string_split(split_part(network, '/', 1), '.')[3] AS BIGINT) * 256 + CAST(string_split(split_part(network, '/', 1), '.')[4] AS BIGINT) END AS addr
  FROM city_blocks
),
spans AS (
  SELECT network, geoname_id, plen, (addr // (CAST(1 AS BIGINT) << (32 - plen))) * (CAST(1 AS BIGINT) << (32 - plen)) AS lo,
         CAST(1 AS BIGINT) << (32 - plen) AS size
  FROM blocks WHERE addr IS NOT NULL AND plen BETWEEN 0 AND 32
),
hosts AS (SELECT host, CASE WHEN regexp_full_match(host, '[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}')
   AND list_bool_and(list_transform(string_split(host, '.'), lambda o: CAST(o AS INTEGER) <= 255))
  THEN CAST(string_split(host, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(host, '.')[2] AS BIGINT) * 65536
     + CAST(string_split(host, '.')[3] AS BIGINT) * 256 + CAST(string_split(host, '.')[4] AS BIGINT) END AS ip FROM (SELECT DISTINCT host FROM response_packets)),
matched AS (
  SELECT h.host, s.network, s.plen, s.geoname_id FROM hosts h JOIN spans s ON h.ip >= s.lo AND h.ip < s.lo + s.size
  WHERE h.ip IS NOT NULL
),
best AS (SELECT * FROM matched QUALIFY plen = max(plen) OVER (PARTITION BY host)),
keys AS (SELECT DISTINCT CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS k FROM city_blocks),
flags AS (
  SELECT r.host,
         CASE WHEN len(string_split(r.host, '.')) >= 3 THEN array_to_string(string_split(r.host, '.')[1:3], '.') END IN (SELECT k FROM keys WHERE k IS NOT NULL) AS by_prefix,
         r.host IN (SELECT host FROM best) AS by_containment
  FROM response_packets r
)
SELECT coalesce(by_prefix, false) AS by_prefix, by_containment, count(*) AS rows FROM flags GROUP BY 1, 2
