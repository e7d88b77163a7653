-- Every flow with the owner of its own responder network key.
WITH owners AS (SELECT *, CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS network_id FROM asn)
SELECT p.uid, p.response_network_id, p.label, p.detailed_label, p.insert_date, a.network AS asn_network,
       a.autonomous_system_number, a.autonomous_system_organization
FROM packets p LEFT JOIN owners a ON p.response_network_id = a.network_id
