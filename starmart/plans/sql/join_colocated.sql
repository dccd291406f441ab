-- Fact rows per artists row (each fact row once per artists row of its id).
WITH fact AS (
  SELECT DISTINCT make_timestamp((e.ts // 1000) * 1000000) AS start_time,
         CAST(NULLIF(e.userId, '') AS INTEGER) AS user_id, e.level, s.song_id, s.artist_id,
         e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM listen_events e
  JOIN song_meta s ON e.artist = s.artist_name AND e.song = s.title AND e.length = s.duration
  WHERE e.page = 'NextSong'
),
artists AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude
  FROM song_meta WHERE artist_id IS NOT NULL
)
SELECT f.artist_id, a.name, CAST(count(*) AS BIGINT) AS plays
FROM fact f JOIN artists a ON f.artist_id = a.artist_id
GROUP BY f.artist_id, a.name
