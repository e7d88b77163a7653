-- Located flows, Attack flows and Attack share per responder country.
WITH blocks AS (SELECT *, CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS network_id FROM city_blocks),
located AS (
  SELECT b.network_id, b.network, l.continent_code, l.continent_name, l.country_iso_code, l.country_name
  FROM blocks b LEFT JOIN city_locations l ON b.geoname_id = l.geoname_id
)
SELECT g.country_name, g.country_iso_code, count(*) AS flows,
       count(*) FILTER (WHERE p.detailed_label = 'Attack') AS attack_flows,
       (count(*) FILTER (WHERE p.detailed_label = 'Attack')) / count(*) AS attack_share
FROM packets p JOIN located g ON p.response_network_id = g.network_id
WHERE g.country_name IS NOT NULL AND g.country_iso_code IS NOT NULL
GROUP BY 1, 2
