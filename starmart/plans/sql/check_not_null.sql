-- NULL counts of the required fact and songs columns.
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
SELECT 'songplays' AS table_name, 'start_time' AS column_name, CAST(count(*) FILTER (WHERE start_time IS NULL) AS BIGINT) AS null_count FROM fact
UNION ALL SELECT 'songplays', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM fact
UNION ALL SELECT 'songplays', 'level', count(*) FILTER (WHERE level IS NULL) FROM fact
UNION ALL SELECT 'songplays', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM fact
UNION ALL SELECT 'songplays', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM fact
UNION ALL SELECT 'songplays', 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM fact
UNION ALL SELECT 'songs', 'title', count(*) FILTER (WHERE title IS NULL) FROM songs
UNION ALL SELECT 'songs', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM songs
UNION ALL SELECT 'songs', 'year', count(*) FILTER (WHERE year IS NULL) FROM songs
UNION ALL SELECT 'songs', 'duration', count(*) FILTER (WHERE duration IS NULL) FROM songs
