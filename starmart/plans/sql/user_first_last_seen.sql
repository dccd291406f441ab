-- First and last activity, events, plays and sessions per logged-in user.
WITH lines AS (
  SELECT DISTINCT ON (file_path, line_no) userId, ts, page, sessionId
  FROM listen_events WHERE userId <> ''
)
SELECT CAST(userId AS INTEGER) AS user_id, epoch_ms(min(ts)) AS first_seen, epoch_ms(max(ts)) AS last_seen,
       CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays,
       CAST(count(DISTINCT sessionId) AS BIGINT) AS sessions
FROM lines GROUP BY userId
