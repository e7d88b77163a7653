-- Data lines that cannot become flows, with the first failing rule.
WITH lines AS (
  SELECT DISTINCT path, line_no, regexp_replace(line, '\r$', '') AS line, landed_at FROM conn_lines
),
data AS (
  SELECT path, line_no, line, landed_at, string_split(line, chr(9)) AS f FROM lines
  WHERE line <> '' AND NOT starts_with(line, '#')
),
checked AS (
  SELECT path, line_no, line, CAST(len(f) AS INTEGER) AS field_count,
         CASE WHEN len(f) <> 21 THEN 'field_count'
              WHEN NOT ((regexp_full_match(coalesce(f[4], ''), '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL)
   AND (regexp_full_match(coalesce(f[6], ''), '[+-]?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL)
   AND (regexp_full_match(coalesce(f[15], ''), '[+-]?[0-9]+') AND TRY_CAST(f[15] AS BIGINT) IS NOT NULL)
   AND (regexp_full_match(coalesce(f[17], ''), '[+-]?[0-9]+') AND TRY_CAST(f[17] AS BIGINT) IS NOT NULL)
   AND (regexp_full_match(coalesce(f[18], ''), '[+-]?[0-9]+') AND TRY_CAST(f[18] AS BIGINT) IS NOT NULL)
   AND (regexp_full_match(coalesce(f[19], ''), '[+-]?[0-9]+') AND TRY_CAST(f[19] AS BIGINT) IS NOT NULL)
   AND (regexp_full_match(coalesce(f[20], ''), '[+-]?[0-9]+') AND TRY_CAST(f[20] AS BIGINT) IS NOT NULL)) THEN 'bad_integer'
              WHEN NOT regexp_full_match(f[1], '[0-9]+([.][0-9]+)?') THEN 'bad_ts' END AS reason
  FROM data
)
SELECT path, line_no, reason, field_count, line FROM checked WHERE reason IS NOT NULL
