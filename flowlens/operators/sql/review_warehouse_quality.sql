-- Partition alignment, fact count parity and the six-table join probe as pass or fail.
WITH align AS (
WITH d AS (
  SELECT DISTINCT insert_date, 'p' AS t FROM packets
  UNION ALL SELECT DISTINCT insert_date, 'o' FROM originate_packets
  UNION ALL SELECT DISTINCT insert_date, 'r' FROM response_packets
)
SELECT insert_date, bool_or(t = 'p') AS in_packets, bool_or(t = 'o') AS in_originate, bool_or(t = 'r') AS in_response,
       bool_or(t = 'p') AND bool_or(t = 'o') AND bool_or(t = 'r') AS aligned
FROM d GROUP BY 1
),
parity AS (
WITH c AS (SELECT (SELECT count(*) FROM packets) AS packets_rows, (SELECT count(*) FROM originate_packets) AS originate_rows,
                  (SELECT count(*) FROM response_packets) AS response_rows)
SELECT packets_rows, originate_rows, response_rows, packets_rows = originate_rows AND originate_rows = response_rows AS equal FROM c
),
probe AS (
WITH blocks AS (SELECT *, CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS network_id FROM city_blocks),
owners AS (SELECT *, CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS network_id FROM asn)
SELECT EXISTS (
  SELECT 1 FROM packets p
  JOIN originate_packets o ON o.uid = p.uid AND o.insert_date = p.insert_date
  JOIN response_packets r ON r.uid = p.uid AND r.insert_date = p.insert_date
  JOIN blocks b ON b.network_id = p.response_network_id
  JOIN city_locations l ON l.geoname_id = b.geoname_id
  JOIN owners a ON a.network_id = p.response_network_id
) AS ok
)
SELECT 'partition_alignment' AS check_name, count(*) FILTER (WHERE NOT aligned) = 0 AS passed,
       count(*) FILTER (WHERE NOT aligned) AS failures FROM align
UNION ALL
SELECT 'fact_count_parity', equal, greatest(packets_rows, originate_rows, response_rows) - least(packets_rows, originate_rows, response_rows) FROM parity
UNION ALL
SELECT 'join_probe', ok, CASE WHEN ok THEN 0 ELSE 1 END FROM probe
