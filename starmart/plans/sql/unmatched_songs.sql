-- Twenty most played (artist, song) pairs that match no catalog song with an id.
WITH keys AS (
  SELECT DISTINCT artist_name, title, duration FROM song_meta WHERE song_id IS NOT NULL
)
SELECT artist, song, CAST(count(*) AS BIGINT) AS plays
FROM listen_events p
WHERE page = 'NextSong' AND NOT EXISTS (
  SELECT 1 FROM keys k WHERE k.artist_name = p.artist AND k.title = p.song AND k.duration = p.length)
GROUP BY artist, song
ORDER BY plays DESC, artist ASC NULLS LAST, song ASC NULLS LAST LIMIT 20
