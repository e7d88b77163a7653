-- The four analysis reports over all days, tagged by report.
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
