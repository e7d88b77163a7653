-- Flows per non-NULL detailed label.
SELECT detailed_label, count(*) AS count FROM packets WHERE detailed_label IS NOT NULL GROUP BY 1
