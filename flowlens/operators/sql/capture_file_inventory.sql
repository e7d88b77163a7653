-- One audit row per capture file.
WITH lines AS (SELECT DISTINCT path, line_no, line, landed_at FROM conn_lines),
marked AS (
  SELECT *, regexp_replace(line, '\r$', '') AS text FROM lines
),
marked2 AS (
  SELECT *, text <> '' AND NOT starts_with(text, '#') AS is_data, split_part(text, chr(9), 1) AS f1 FROM marked
)
SELECT path, split_part(path, '/', 1) AS capture, CAST(len(path) - len(replace(path, '/', '')) AS INTEGER) AS depth,
       min(landed_at) AS landed_at, count(*) AS total_lines,
       count(*) FILTER (WHERE starts_with(line, '#')) AS comment_lines,
       count(*) FILTER (WHERE is_data) AS data_lines,
       bool_or(starts_with(line, '#close')) AS has_close,
       min(CASE WHEN is_data AND regexp_full_match(f1, '[0-9]+[.][0-9]+')
           THEN DATE '1970-01-01' + CAST(floor(TRY_CAST(split_part(f1, '.', 1) AS BIGINT) / 86400) AS INTEGER) END) AS first_day,
       max(CASE WHEN is_data AND regexp_full_match(f1, '[0-9]+[.][0-9]+')
           THEN DATE '1970-01-01' + CAST(floor(TRY_CAST(split_part(f1, '.', 1) AS BIGINT) / 86400) AS INTEGER) END) AS last_day,
       split_part(path, '/', 1) IN ('Honeypot-Capture-4-1', 'Honeypot-Capture-5-1', 'Honeypot-Capture-7-1') AS excluded
FROM marked2 GROUP BY path
