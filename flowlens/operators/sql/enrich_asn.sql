-- Geo-enriched flows with the owner found through the matched block's key.
WITH blocks AS (SELECT *, CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS network_id FROM city_blocks),
owners AS (SELECT *, CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS network_id FROM asn),
located AS (
  SELECT b.network_id, b.network, l.country_iso_code, l.country_name
  FROM blocks b LEFT JOIN city_locations l ON b.geoname_id = l.geoname_id
),
geo AS (
  SELECT p.uid, p.response_network_id, p.label, p.detailed_label, p.insert_date,
         g.network AS city_network, g.network_id AS block_key, g.country_iso_code, g.country_name
  FROM packets p LEFT JOIN located g ON p.response_network_id = g.network_id
)
SELECT geo.uid, geo.response_network_id, geo.label, geo.detailed_label, geo.insert_date, geo.city_network,
       geo.country_iso_code, geo.country_name, a.network AS asn_network, a.autonomous_system_number,
       a.autonomous_system_organization
FROM geo LEFT JOIN owners a ON geo.block_key = a.network_id
