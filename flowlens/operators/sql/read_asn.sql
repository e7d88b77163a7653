-- The owner lookup with its three-octet block key.
SELECT network, autonomous_system_number, autonomous_system_organization, CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS network_id FROM asn
