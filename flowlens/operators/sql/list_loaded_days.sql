-- Each fact table's loaded days with label, bounds and 1-based position.
WITH d AS (
  SELECT DISTINCT 'packets' AS table_name, insert_date FROM packets
  UNION ALL SELECT DISTINCT 'originate_packets', insert_date FROM originate_packets
  UNION ALL SELECT DISTINCT 'response_packets', insert_date FROM response_packets
)
SELECT table_name, insert_date,
       CAST(year(insert_date) AS VARCHAR) || '_' || CAST(month(insert_date) AS VARCHAR) || '_' || CAST(day(insert_date) AS VARCHAR) AS day_label,
       insert_date AS day_start, CAST(insert_date + INTERVAL 1 DAY AS DATE) AS day_end,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY insert_date) AS INTEGER) AS position
FROM d
