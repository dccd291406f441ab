-- Songs near the plays that no song matches exactly. lower() is close enough to full case
-- folding for names without letters such as the German sharp s.
WITH plays AS (
  SELECT DISTINCT ON (file_path, line_no) artist, song, length FROM listen_events WHERE page = 'NextSong'
), songs AS (
  SELECT DISTINCT artist_name, title, duration, song_id FROM song_meta WHERE song_id IS NOT NULL
), lost AS (
  SELECT artist, song, length, count(*) AS plays FROM plays
  WHERE NOT EXISTS (SELECT 1 FROM songs WHERE artist_name = artist AND title = song AND duration = length)
  GROUP BY ALL
)
SELECT DISTINCT artist, song, length, song_id, plays
FROM lost JOIN songs ON lower(nfc_normalize(trim(artist_name))) = lower(nfc_normalize(trim(artist)))
  AND lower(nfc_normalize(trim(title))) = lower(nfc_normalize(trim(song))) AND abs(duration - length) < 1
