-- Per load day, flows lacking an originator row, a responder row, or both.
WITH f AS (
  SELECT p.insert_date,
         NOT EXISTS (SELECT 1 FROM originate_packets o WHERE o.uid = p.uid AND o.insert_date = p.insert_date) AS no_o,
         NOT EXISTS (SELECT 1 FROM response_packets r WHERE r.uid = p.uid AND r.insert_date = p.insert_date) AS no_r
  FROM packets p
)
SELECT insert_date, count(*) FILTER (WHERE no_o) AS no_originate, count(*) FILTER (WHERE no_r) AS no_response,
       count(*) FILTER (WHERE no_o AND no_r) AS no_either
FROM f WHERE no_o OR no_r GROUP BY 1
