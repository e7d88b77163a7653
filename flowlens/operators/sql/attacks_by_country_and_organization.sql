-- Attack flows per responder country and owner name.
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
)
SELECT country_iso_code, country_name, autonomous_system_organization, count(*) AS count
FROM owned
WHERE country_iso_code IS NOT NULL AND country_name IS NOT NULL AND autonomous_system_organization IS NOT NULL
GROUP BY 1, 2, 3
