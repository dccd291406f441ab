-- What became of each landed log row, per file.
WITH songs AS (SELECT * FROM song_meta WHERE song_id IS NOT NULL AND artist_id IS NOT NULL),
rows AS (
  SELECT *, row_number() OVER (PARTITION BY file_path, line_no) AS copy FROM listen_events
), judged AS (
  SELECT *, CASE WHEN copy > 1 THEN 'copy' WHEN page IS DISTINCT FROM 'NextSong' THEN 'not_a_play'
    WHEN userId = '' THEN 'no_user'
    WHEN artist IS NULL OR artist NOT IN (SELECT artist_name FROM songs WHERE artist_name IS NOT NULL)
      THEN 'unknown_artist'
    WHEN NOT EXISTS (SELECT 1 FROM songs s WHERE s.artist_name = artist AND s.title = song) THEN 'unknown_title'
    WHEN NOT EXISTS (SELECT 1 FROM songs s WHERE s.artist_name = artist AND s.title = song
                     AND s.duration = length) THEN 'other_length' ELSE 'loaded' END AS outcome
  FROM rows
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY outcome, ts // 1000, userId, level, sessionId, location, userAgent,
                               artist, song, length ORDER BY ts, file_path, line_no) AS place
  FROM judged
)
SELECT file_path, CASE WHEN outcome = 'loaded' AND place > 1 THEN 'same_second' ELSE outcome END AS outcome,
       count(*) AS line_count
FROM ranked GROUP BY ALL
