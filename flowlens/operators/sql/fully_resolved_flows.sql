-- Flows resolving through both endpoints, a city block, its place and an owner.
WITH blocks AS (SELECT *, CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS network_id FROM city_blocks),
owners AS (SELECT *, CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS network_id FROM asn)
SELECT p.uid, p.insert_date, r.host AS response_host, p.detailed_label, b.network AS city_network, b.geoname_id,
       l.country_iso_code, a.network AS asn_network, a.autonomous_system_number
FROM packets p
JOIN originate_packets o ON o.uid = p.uid AND o.insert_date = p.insert_date
JOIN response_packets r ON r.uid = p.uid AND r.insert_date = p.insert_date
JOIN blocks b ON b.network_id = p.response_network_id
JOIN city_locations l ON l.geoname_id = b.geoname_id
JOIN owners a ON a.network_id = p.response_network_id
