-- Song ids whose catalog rows disagree on title, artist, year or duration.
SELECT song_id, CAST(count(DISTINCT (title, artist_id, year, duration)) AS BIGINT) AS versions,
       CAST(count(*) AS BIGINT) AS rows
FROM song_meta WHERE song_id IS NOT NULL
GROUP BY song_id HAVING count(DISTINCT (title, artist_id, year, duration)) >= 2
