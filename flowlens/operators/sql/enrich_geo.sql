-- Every flow with its responder's block and place by three-octet equality.
WITH blocks AS (SELECT *, CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS network_id FROM city_blocks),
located AS (
  SELECT b.network_id, b.network, b.geoname_id, l.continent_code, l.country_iso_code, l.country_name,
         l.city_name, b.latitude, b.longitude
  FROM blocks b LEFT JOIN city_locations l ON b.geoname_id = l.geoname_id
)
SELECT p.timestamp, p.uid, p.response_network_id, p.protocol, p.label, p.detailed_label, p.insert_date,
       g.network AS city_network, g.geoname_id, g.continent_code, g.country_iso_code, g.country_name,
       g.city_name, g.latitude, g.longitude
FROM packets p LEFT JOIN located g ON p.response_network_id = g.network_id
