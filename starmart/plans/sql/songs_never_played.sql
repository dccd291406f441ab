-- Song ids of the songs dimension that no fact row refers to.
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
SELECT song_id, min(artist_id) AS artist_id FROM songs
WHERE song_id NOT IN (SELECT song_id FROM fact WHERE song_id IS NOT NULL)
GROUP BY song_id
