-- Flows loaded under a day other than their UTC event day.
WITH d AS (
  SELECT insert_date,
         CASE WHEN regexp_full_match(timestamp, '[+-]?[0-9]+')
              THEN DATE '1970-01-01' + CAST(floor(TRY_CAST(timestamp AS BIGINT) / 86400) AS INTEGER) END AS event_day
  FROM packets
)
SELECT insert_date, event_day, CAST(insert_date - event_day AS INTEGER) AS lag_days, count(*) AS flows
FROM d WHERE event_day IS NOT NULL AND event_day <> insert_date GROUP BY 1, 2
