-- Flows and active days per protocol, service and label.
SELECT protocol, service, label, count(*) AS flows, count(DISTINCT insert_date) AS days
FROM packets GROUP BY 1, 2, 3
