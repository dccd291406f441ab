-- One row per (userId, sessionId) over distinct log lines.
WITH lines AS (
  SELECT DISTINCT ON (file_path, line_no) userId, sessionId, ts, page FROM listen_events
)
SELECT userId AS user_id, sessionId AS session_id, epoch_ms(min(ts)) AS first_event,
       epoch_ms(max(ts)) AS last_event, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays
FROM lines GROUP BY userId, sessionId
