-- Uids loaded on two or more days.
SELECT uid, count(DISTINCT insert_date) AS days, min(insert_date) AS first_day, max(insert_date) AS last_day,
       count(*) AS rows
FROM packets GROUP BY uid HAVING count(DISTINCT insert_date) >= 2
