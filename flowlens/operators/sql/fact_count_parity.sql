-- The three fact totals and whether they are equal.
WITH c AS (SELECT (SELECT count(*) FROM packets) AS packets_rows, (SELECT count(*) FROM originate_packets) AS originate_rows,
                  (SELECT count(*) FROM response_packets) AS response_rows)
SELECT packets_rows, originate_rows, response_rows, packets_rows = originate_rows AND originate_rows = response_rows AS equal FROM c
