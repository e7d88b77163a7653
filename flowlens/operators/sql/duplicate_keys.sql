-- Key values held by two or more rows, per table.
WITH keyed AS (
  SELECT 'packets' AS table_name, uid || '|' || originate_network_id || '|' || response_network_id || '|' || CAST(insert_date AS VARCHAR) AS key_value FROM packets
  UNION ALL SELECT 'originate_packets', uid || '|' || CAST(insert_date AS VARCHAR) FROM originate_packets
  UNION ALL SELECT 'response_packets', uid || '|' || CAST(insert_date AS VARCHAR) FROM response_packets
  UNION ALL SELECT 'asn', CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END FROM asn
  UNION ALL SELECT 'city_blocks', CASE WHEN len(string_split(split_part(network, '/', 1), '.')) = 4 AND string_split(split_part(network, '/', 1), '.')[4] = '0' THEN array_to_string(string_split(split_part(network, '/', 1), '.')[1:3], '.') END FROM city_blocks
  UNION ALL SELECT 'city_locations', CAST(geoname_id AS VARCHAR) FROM city_locations
)
SELECT table_name, key_value, count(*) AS occurrences FROM keyed WHERE key_value IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
