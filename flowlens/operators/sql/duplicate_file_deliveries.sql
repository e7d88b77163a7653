-- Files with at least one line delivered more than once.
WITH per_line AS (SELECT path, line_no, count(*) AS n FROM conn_lines GROUP BY 1, 2)
SELECT path, max(n) AS copies, CAST(sum(n - 1) AS BIGINT) AS repeated_rows FROM per_line GROUP BY 1 HAVING max(n) > 1
