-- Rows and distinct logged-in users per (page, method, status).
SELECT page, method, status, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS BIGINT) AS users
FROM listen_events GROUP BY page, method, status
