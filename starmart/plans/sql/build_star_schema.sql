-- Row counts of the five star tables.
WITH fact AS (
  SELECT DISTINCT make_timestamp((e.ts // 1000) * 1000000) AS start_time,
         CAST(NULLIF(e.userId, '') AS INTEGER) AS user_id, e.level, s.song_id, s.artist_id,
         e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM listen_events e
  JOIN song_meta s ON e.artist = s.artist_name AND e.song = s.title AND e.length = s.duration
  WHERE e.page = 'NextSong'
),
users AS (
  SELECT DISTINCT CAST(NULLIF(userId, '') AS INTEGER) AS user_id, firstName AS first_name,
         lastName AS last_name, gender, level
  FROM listen_events WHERE page = 'NextSong' AND userId <> ''
),
songs AS (
  SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_meta WHERE song_id IS NOT NULL
),
artists AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude
  FROM song_meta WHERE artist_id IS NOT NULL
),
time AS (
  SELECT DISTINCT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
         CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
         CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
         CAST(dayofweek(start_time) AS INTEGER) AS weekday
  FROM fact
)
SELECT 'songplays' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'songs', count(*) FROM songs
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'time', count(*) FROM time
