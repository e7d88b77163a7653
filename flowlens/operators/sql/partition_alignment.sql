-- The facts' loaded days side by side, matched by date.
WITH d AS (
  SELECT DISTINCT insert_date, 'p' AS t FROM packets
  UNION ALL SELECT DISTINCT insert_date, 'o' FROM originate_packets
  UNION ALL SELECT DISTINCT insert_date, 'r' FROM response_packets
)
SELECT insert_date, bool_or(t = 'p') AS in_packets, bool_or(t = 'o') AS in_originate, bool_or(t = 'r') AS in_response,
       bool_or(t = 'p') AND bool_or(t = 'o') AND bool_or(t = 'r') AS aligned
FROM d GROUP BY 1
