-- Flows whose detailed label is exactly Attack.
SELECT * FROM packets WHERE detailed_label = 'Attack'
