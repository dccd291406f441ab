-- Distinct listeners and fact rows per calendar date.
WITH fact AS (
  SELECT DISTINCT make_timestamp((e.ts // 1000) * 1000000) AS start_time,
         CAST(NULLIF(e.userId, '') AS INTEGER) AS user_id, e.level, s.song_id, s.artist_id,
         e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM listen_events e
  JOIN song_meta s ON e.artist = s.artist_name AND e.song = s.title AND e.length = s.duration
  WHERE e.page = 'NextSong'
)
SELECT CAST(start_time AS DATE) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count(*) AS BIGINT) AS plays
FROM fact GROUP BY 1
