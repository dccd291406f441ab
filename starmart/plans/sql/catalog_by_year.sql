-- Distinct songs and artists per release year.
SELECT year, CAST(count(DISTINCT song_id) AS BIGINT) AS songs, CAST(count(DISTINCT artist_id) AS BIGINT) AS artists
FROM song_meta WHERE song_id IS NOT NULL GROUP BY year
