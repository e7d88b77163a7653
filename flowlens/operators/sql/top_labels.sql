-- The five most frequent detailed labels.
WITH counts AS (SELECT detailed_label, count(*) AS count FROM packets WHERE detailed_label IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, detailed_label) AS INTEGER) AS rank, detailed_label, count
FROM counts ORDER BY count DESC, detailed_label LIMIT 5
