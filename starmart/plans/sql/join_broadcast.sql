-- Fact rows per songs row (each fact row once per songs row of its id).
WITH fact AS (
  SELECT DISTINCT make_timestamp((e.ts // 1000) * 1000000) AS start_time,
         CAST(NULLIF(e.userId, '') AS INTEGER) AS user_id, e.level, s.song_id, s.artist_id,
         e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM listen_events e
  JOIN song_meta s ON e.artist = s.artist_name AND e.song = s.title AND e.length = s.duration
  WHERE e.page = 'NextSong'
),
songs AS (
  SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_meta WHERE song_id IS NOT NULL
)
SELECT f.song_id, s.title, CAST(count(*) AS BIGINT) AS plays
FROM fact f JOIN songs s ON f.song_id = s.song_id
GROUP BY f.song_id, s.title
