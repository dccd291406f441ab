-- Songs of each artist id that were played, and that never were.
WITH songs AS (
  SELECT DISTINCT artist_id, song_id FROM song_meta WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
), played AS (
  SELECT DISTINCT song_id FROM song_meta JOIN listen_events
    ON artist = artist_name AND song = title AND length = duration AND page = 'NextSong'
)
SELECT artist_id, count(*) AS songs, count(p.song_id) AS played, count(*) - count(p.song_id) AS never_played
FROM songs LEFT JOIN played p USING (song_id) GROUP BY artist_id
