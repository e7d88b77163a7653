-- Flow fact rows loaded in March 2026.
SELECT * FROM packets WHERE insert_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
