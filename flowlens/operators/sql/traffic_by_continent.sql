-- Flows, malicious flows and Attack flows per responder continent.
WITH blocks AS (SELECT *, CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS network_id FROM city_blocks),
located AS (
  SELECT b.network_id, b.network, l.continent_code, l.continent_name, l.country_iso_code, l.country_name
  FROM blocks b LEFT JOIN city_locations l ON b.geoname_id = l.geoname_id
)
SELECT g.continent_code, g.continent_name, count(*) AS flows,
       count(*) FILTER (WHERE p.label = 'Malicious') AS malicious,
       count(*) FILTER (WHERE p.detailed_label = 'Attack') AS attacks
FROM packets p JOIN located g ON p.response_network_id = g.network_id
WHERE g.continent_code IS NOT NULL AND g.continent_name IS NOT NULL
GROUP BY 1, 2
