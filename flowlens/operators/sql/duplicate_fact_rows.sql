-- Exact repeated rows per fact table and load day.
WITH o AS (SELECT uid, host, port, bytes, local, packets, ip_bytes, insert_date, count(*) AS n FROM originate_packets GROUP BY ALL HAVING count(*) > 1),
r AS (SELECT uid, host, port, bytes, local, packets, ip_bytes, insert_date, count(*) AS n FROM response_packets GROUP BY ALL HAVING count(*) > 1),
p2 AS (SELECT timestamp, uid, originate_network_id, response_network_id, protocol, service, duration, connection_state,
              missed_bytes, history, tunnel_parents, label, detailed_label, insert_date, count(*) AS n
       FROM packets GROUP BY ALL HAVING count(*) > 1)
SELECT 'packets' AS table_name, insert_date, CAST(sum(n - 1) AS BIGINT) AS extra_rows, count(*) AS distinct_repeated FROM p2 GROUP BY 2
UNION ALL SELECT 'originate_packets', insert_date, CAST(sum(n - 1) AS BIGINT), count(*) FROM o GROUP BY 2
UNION ALL SELECT 'response_packets', insert_date, CAST(sum(n - 1) AS BIGINT), count(*) FROM r GROUP BY 2
