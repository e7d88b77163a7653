-- NULL counts of the required columns, with the table's row count.
WITH b AS (SELECT *, CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS network_id FROM city_blocks),
a AS (SELECT *, CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END AS network_id FROM asn)
SELECT 'packets' AS table_name, 'uid' AS column_name, count(*) FILTER (WHERE uid IS NULL) AS null_rows, count(*) AS total_rows FROM packets
UNION ALL SELECT 'packets', 'originate_network_id', count(*) FILTER (WHERE originate_network_id IS NULL), count(*) FROM packets
UNION ALL SELECT 'packets', 'response_network_id', count(*) FILTER (WHERE response_network_id IS NULL), count(*) FROM packets
UNION ALL SELECT 'packets', 'insert_date', count(*) FILTER (WHERE insert_date IS NULL), count(*) FROM packets
UNION ALL SELECT 'originate_packets', 'uid', count(*) FILTER (WHERE uid IS NULL), count(*) FROM originate_packets
UNION ALL SELECT 'originate_packets', 'insert_date', count(*) FILTER (WHERE insert_date IS NULL), count(*) FROM originate_packets
UNION ALL SELECT 'response_packets', 'uid', count(*) FILTER (WHERE uid IS NULL), count(*) FROM response_packets
UNION ALL SELECT 'response_packets', 'insert_date', count(*) FILTER (WHERE insert_date IS NULL), count(*) FROM response_packets
UNION ALL SELECT 'asn', 'network_id', count(*) FILTER (WHERE network_id IS NULL), count(*) FROM a
UNION ALL SELECT 'city_blocks', 'network_id', count(*) FILTER (WHERE network_id IS NULL), count(*) FROM b
UNION ALL SELECT 'city_blocks', 'geoname_id', count(*) FILTER (WHERE geoname_id IS NULL), count(*) FROM b
UNION ALL SELECT 'city_blocks', 'registered_country_geoname_id', count(*) FILTER (WHERE registered_country_geoname_id IS NULL), count(*) FROM b
UNION ALL SELECT 'city_blocks', 'represented_country_geoname_id', count(*) FILTER (WHERE represented_country_geoname_id IS NULL), count(*) FROM b
UNION ALL SELECT 'city_locations', 'geoname_id', count(*) FILTER (WHERE geoname_id IS NULL), count(*) FROM city_locations
