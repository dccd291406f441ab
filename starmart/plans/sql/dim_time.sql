-- Calendar parts of every distinct start time of the fact.
WITH fact AS (
  SELECT DISTINCT make_timestamp((e.ts // 1000) * 1000000) AS start_time,
         CAST(NULLIF(e.userId, '') AS INTEGER) AS user_id, e.level, s.song_id, s.artist_id,
         e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM listen_events e
  JOIN song_meta s ON e.artist = s.artist_name AND e.song = s.title AND e.length = s.duration
  WHERE e.page = 'NextSong'
),
time AS (
  SELECT DISTINCT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
         CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
         CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
         CAST(dayofweek(start_time) AS INTEGER) AS weekday
  FROM fact
)
SELECT * FROM time
