-- Attack flows per responder country (three-octet lookup), with iso3.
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
