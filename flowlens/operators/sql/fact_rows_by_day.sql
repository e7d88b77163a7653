-- Rows per fact table and load day.
SELECT 'packets' AS table_name, insert_date, count(*) AS row_count FROM packets GROUP BY 2
UNION ALL SELECT 'originate_packets', insert_date, count(*) FROM originate_packets GROUP BY 2
UNION ALL SELECT 'response_packets', insert_date, count(*) FROM response_packets GROUP BY 2
