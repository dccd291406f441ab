-- Distinct users and distinct play lines per (year, month, level) of logged-in plays.
WITH plays AS (
  SELECT make_timestamp(ts * 1000) AS t, level, userId, file_path, line_no
  FROM listen_events WHERE page = 'NextSong' AND userId <> ''
)
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, level,
       CAST(count(DISTINCT userId) AS BIGINT) AS users,
       CAST(count(DISTINCT (file_path, line_no)) AS BIGINT) AS plays
FROM plays GROUP BY 1, 2, 3
