-- The four analysis reports over the flows that the captures themselves hold.
WITH lake AS (
WITH lines AS (
  SELECT DISTINCT path, line_no, regexp_replace(line, '\r$', '') AS line, landed_at FROM conn_lines
),
data AS (
  SELECT path, line_no, line, landed_at, string_split(line, chr(9)) AS f FROM lines
  WHERE line <> '' AND NOT starts_with(line, '#')
),
flows AS (
  SELECT path, line_no, f[1] AS ts, f[2] AS uid, f[3] AS originate_host, CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS originate_port, f[5] AS response_host,
  CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS response_port, f[7] AS protocol, f[8] AS service, f[9] AS duration, f[10] AS originate_bytes,
  f[11] AS response_bytes, f[12] AS connection_state, f[13] AS local_originate, f[14] AS local_response,
  CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS BIGINT) END AS missed_bytes, f[16] AS history, CASE WHEN regexp_full_match(f[17], '[+-]?[0-9]+') THEN TRY_CAST(f[17] AS BIGINT) END AS originate_packets,
  CASE WHEN regexp_full_match(f[18], '[+-]?[0-9]+') THEN TRY_CAST(f[18] AS BIGINT) END AS originate_ip_bytes, CASE WHEN regexp_full_match(f[19], '[+-]?[0-9]+') THEN TRY_CAST(f[19] AS BIGINT) END AS response_packets, CASE WHEN regexp_full_match(f[20], '[+-]?[0-9]+') THEN TRY_CAST(f[20] AS BIGINT) END AS response_ip_bytes,
         regexp_split_to_array(f[21], ' {3,}') AS lbl
  FROM data
  WHERE len(f) = 21 AND NOT list_has_any(string_split(path, '/'), ['Honeypot-Capture-4-1', 'Honeypot-Capture-5-1', 'Honeypot-Capture-7-1']) AND (regexp_full_match(coalesce(f[4], ''), '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL)
   AND (regexp_full_match(coalesce(f[6], ''), '[+-]?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL)
   AND (regexp_full_match(coalesce(f[15], ''), '[+-]?[0-9]+') AND TRY_CAST(f[15] AS BIGINT) IS NOT NULL)
   AND (regexp_full_match(coalesce(f[17], ''), '[+-]?[0-9]+') AND TRY_CAST(f[17] AS BIGINT) IS NOT NULL)
   AND (regexp_full_match(coalesce(f[18], ''), '[+-]?[0-9]+') AND TRY_CAST(f[18] AS BIGINT) IS NOT NULL)
   AND (regexp_full_match(coalesce(f[19], ''), '[+-]?[0-9]+') AND TRY_CAST(f[19] AS BIGINT) IS NOT NULL)
   AND (regexp_full_match(coalesce(f[20], ''), '[+-]?[0-9]+') AND TRY_CAST(f[20] AS BIGINT) IS NOT NULL)
),
clean AS (
  SELECT *, lbl[1] AS tunnel_parents, lbl[2] AS label, lbl[3] AS detailed_label,
         split_part(ts, '.', 1) AS timestamp,
         CASE WHEN regexp_full_match(split_part(ts, '.', 1), '[+-]?[0-9]+')
              THEN DATE '1970-01-01' + CAST(floor(TRY_CAST(split_part(ts, '.', 1) AS BIGINT) / 86400) AS INTEGER) END AS flow_day
  FROM flows
)
SELECT ts, uid, originate_host, originate_port, response_host, response_port, protocol, service, duration,
  originate_bytes, response_bytes, connection_state, local_originate, local_response, missed_bytes, history,
  originate_packets, originate_ip_bytes, response_packets, response_ip_bytes, tunnel_parents, label, detailed_label,
  timestamp, CAST(year(flow_day) AS INTEGER) AS year, CAST(month(flow_day) AS INTEGER) AS month,
  CAST(day(flow_day) AS INTEGER) AS day FROM clean
),
packets AS (
  SELECT *, CASE WHEN len(string_split(response_host, '.')) >= 3 THEN array_to_string(string_split(response_host, '.')[1:3], '.') END AS response_network_id
  FROM lake WHERE year IS NOT NULL
)
SELECT 'countries' AS report, NULL::INTEGER AS rank, country_name, country_iso_code, iso3, NULL::VARCHAR AS detailed_label, NULL::VARCHAR AS autonomous_system_organization, count FROM (
WITH blocks AS (
  SELECT network, geoname_id, CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS network_id FROM city_blocks
),
located AS (
  SELECT b.network_id, l.country_name, l.country_iso_code
  FROM blocks b LEFT JOIN city_locations l ON b.geoname_id = l.geoname_id
),
counts AS (
  SELECT g.country_name, g.country_iso_code, count(*) AS count
  FROM packets p JOIN located g ON p.response_network_id = g.network_id
  WHERE g.country_name IS NOT NULL AND g.country_iso_code IS NOT NULL
  GROUP BY 1, 2
)
SELECT c.country_name, c.country_iso_code, c.count, cc.iso3
FROM counts c LEFT JOIN country_codes cc ON cc.iso2 = c.country_iso_code
ORDER BY c.count DESC, c.country_name, c.country_iso_code
)
UNION ALL
SELECT 'labels' AS report, rank, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, detailed_label, NULL::VARCHAR, count FROM (
WITH counts AS (SELECT detailed_label, count(*) AS count FROM packets WHERE detailed_label IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, detailed_label) AS INTEGER) AS rank, detailed_label, count
FROM counts ORDER BY count DESC, detailed_label LIMIT 5
)
UNION ALL
SELECT 'attack_countries' AS report, NULL::INTEGER, country_name, country_iso_code, iso3, NULL::VARCHAR, NULL::VARCHAR, count FROM (
WITH blocks AS (
  SELECT network, geoname_id, CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS network_id FROM city_blocks
),
located AS (
  SELECT b.network_id, l.country_name, l.country_iso_code
  FROM blocks b LEFT JOIN city_locations l ON b.geoname_id = l.geoname_id
),
counts AS (
  SELECT g.country_name, g.country_iso_code, count(*) AS count
  FROM packets p JOIN located g ON p.response_network_id = g.network_id
  WHERE p.detailed_label = 'Attack' AND g.country_name IS NOT NULL AND g.country_iso_code IS NOT NULL
  GROUP BY 1, 2
)
SELECT c.country_name, c.country_iso_code, c.count, cc.iso3
FROM counts c LEFT JOIN country_codes cc ON cc.iso2 = c.country_iso_code
ORDER BY c.count DESC, c.country_name, c.country_iso_code
)
UNION ALL
SELECT 'attack_owners' AS report, rank, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, autonomous_system_organization, count FROM (
WITH blocks AS (SELECT *, CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS network_id FROM city_blocks),
located AS (
  SELECT b.network_id, b.network, l.continent_code, l.continent_name, l.country_iso_code, l.country_name
  FROM blocks b LEFT JOIN city_locations l ON b.geoname_id = l.geoname_id
),
owners AS (SELECT *, CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS network_id FROM asn),
owned AS (
  SELECT p.detailed_label, g.country_iso_code, g.country_name, a.autonomous_system_organization
  FROM packets p JOIN located g ON p.response_network_id = g.network_id
  JOIN owners a ON g.network_id = a.network_id
  WHERE p.detailed_label = 'Attack'
),
counts AS (
  SELECT autonomous_system_organization, count(*) AS count
  FROM owned WHERE autonomous_system_organization IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, autonomous_system_organization) AS INTEGER) AS rank,
       autonomous_system_organization, count
FROM counts
ORDER BY count DESC, autonomous_system_organization
LIMIT 5
)
