-- Responder networks first seen on each load day, with their flows that day.
WITH daily AS (
  SELECT response_network_id, insert_date, count(*) AS flows, count(*) FILTER (WHERE detailed_label = 'Attack') AS attack_flows
  FROM packets WHERE response_network_id IS NOT NULL GROUP BY 1, 2
),
firsts AS (SELECT * FROM daily QUALIFY insert_date = min(insert_date) OVER (PARTITION BY response_network_id))
SELECT insert_date, count(*) AS new_networks, CAST(sum(flows) AS BIGINT) AS new_network_flows,
       CAST(sum(attack_flows) AS BIGINT) AS new_network_attack_flows
FROM firsts GROUP BY 1
