-- Log lines landed on two or more rows.
SELECT file_path, line_no, CAST(count(*) AS BIGINT) AS copies
FROM listen_events GROUP BY file_path, line_no HAVING count(*) > 1
