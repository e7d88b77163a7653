-- Flows per load day and detailed label, with the label's share of the day.
WITH counts AS (
  SELECT insert_date, detailed_label, count(*) AS flows FROM packets WHERE detailed_label IS NOT NULL GROUP BY 1, 2
)
SELECT insert_date, detailed_label, flows, flows / sum(flows) OVER (PARTITION BY insert_date) AS share FROM counts
