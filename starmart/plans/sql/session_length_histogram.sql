-- Sessions and distinct non-empty users per bucket of plays per session.
WITH lines AS (
  SELECT DISTINCT ON (file_path, line_no) userId, sessionId, page FROM listen_events
), sessions AS (
  SELECT userId, sessionId, count(*) FILTER (WHERE page = 'NextSong') AS plays
  FROM lines GROUP BY userId, sessionId
)
SELECT CASE WHEN plays = 0 THEN '0' WHEN plays = 1 THEN '1' WHEN plays <= 4 THEN '2-4'
            WHEN plays <= 9 THEN '5-9' WHEN plays <= 19 THEN '10-19' ELSE '20+' END AS bucket,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS BIGINT) AS users
FROM sessions GROUP BY 1
