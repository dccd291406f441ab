-- Artist ids credited under two or more distinct names, names sorted.
WITH pairs AS (
  SELECT DISTINCT artist_id, artist_name FROM song_meta
  WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
)
SELECT artist_id, CAST(count(*) AS BIGINT) AS name_count, list_sort(list(artist_name)) AS names
FROM pairs GROUP BY artist_id HAVING count(*) >= 2
