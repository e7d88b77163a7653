-- Attack flows per responder port, protocol and service, with distinct target hosts.
SELECT r.port AS response_port, p.protocol, p.service, count(*) AS attack_flows, count(DISTINCT r.host) AS targets
FROM packets p
JOIN originate_packets o ON o.uid = p.uid AND o.insert_date = p.insert_date
JOIN response_packets r ON r.uid = p.uid AND r.insert_date = p.insert_date
WHERE p.detailed_label = 'Attack'
GROUP BY 1, 2, 3
