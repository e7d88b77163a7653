-- The first ten flows in a fixed total order.
SELECT CAST(row_number() OVER (ORDER BY insert_date NULLS FIRST, uid NULLS FIRST, timestamp NULLS FIRST,
         originate_network_id NULLS FIRST, response_network_id NULLS FIRST, protocol NULLS FIRST,
         service NULLS FIRST, duration NULLS FIRST, connection_state NULLS FIRST, missed_bytes NULLS FIRST,
         history NULLS FIRST, tunnel_parents NULLS FIRST, label NULLS FIRST, detailed_label NULLS FIRST) AS INTEGER) AS position,
       timestamp, uid, originate_network_id, response_network_id, protocol, service, duration, connection_state,
       missed_bytes, history, tunnel_parents, label, detailed_label, insert_date
FROM packets
ORDER BY position
LIMIT 10
