-- Total rows of every warehouse and lookup table.
SELECT 'packets' AS table_name, count(*) AS row_count FROM packets
UNION ALL SELECT 'originate_packets', count(*) FROM originate_packets
UNION ALL SELECT 'response_packets', count(*) FROM response_packets
UNION ALL SELECT 'asn', count(*) FROM asn
UNION ALL SELECT 'city_blocks', count(*) FROM city_blocks
UNION ALL SELECT 'city_locations', count(*) FROM city_locations
