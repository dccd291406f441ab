-- Per UTC day: distinct play lines, those matching a catalog song with an id, and the share.
WITH plays AS (
  SELECT DISTINCT ON (file_path, line_no) file_path, line_no, artist, song, length, ts
  FROM listen_events WHERE page = 'NextSong'
), keys AS (
  SELECT DISTINCT artist_name, title, duration FROM song_meta WHERE song_id IS NOT NULL
), flagged AS (
  SELECT CAST(make_timestamp(p.ts * 1000) AS DATE) AS day,
         EXISTS (SELECT 1 FROM keys k WHERE k.artist_name = p.artist AND k.title = p.song
                 AND k.duration = p.length) AS hit
  FROM plays p
)
SELECT day, CAST(count(*) AS BIGINT) AS plays, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS matched,
       count(*) FILTER (WHERE hit) / count(*) AS match_rate
FROM flagged GROUP BY day
