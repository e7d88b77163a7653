-- Responder networks with traffic but no city block, with owner presence.
WITH blocks AS (SELECT CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS network_id FROM city_blocks),
owners AS (SELECT CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS network_id FROM asn)
SELECT response_network_id, count(*) AS flows, count(*) FILTER (WHERE detailed_label = 'Attack') AS attack_flows,
       response_network_id IN (SELECT network_id FROM owners WHERE network_id IS NOT NULL) AS has_owner
FROM packets
WHERE response_network_id IS NOT NULL
  AND response_network_id NOT IN (SELECT network_id FROM blocks WHERE network_id IS NOT NULL)
GROUP BY 1
