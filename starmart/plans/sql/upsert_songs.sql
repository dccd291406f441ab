-- The songs dimension after each delivered song id is replaced by its newest complete body.
WITH parsed AS (
  SELECT file_path, modified_at, body,
         json_extract_string(body, '$.song_id') AS song_id,
         json_extract_string(body, '$.artist_id') AS artist_id,
         CAST(NULLIF(json_extract_string(body, '$.artist_latitude'), '') AS DOUBLE) AS artist_latitude,
         CAST(NULLIF(json_extract_string(body, '$.artist_longitude'), '') AS DOUBLE) AS artist_longitude,
         json_extract_string(body, '$.artist_location') AS artist_location,
         json_extract_string(body, '$.artist_name') AS artist_name,
         CAST(NULLIF(json_extract_string(body, '$.duration'), '') AS DOUBLE) AS duration,
         CAST(NULLIF(json_extract_string(body, '$.num_songs'), '') AS INTEGER) AS num_songs,
         json_extract_string(body, '$.title') AS title,
         CAST(NULLIF(json_extract_string(body, '$.year'), '') AS INTEGER) AS year
  FROM song_json
),
songs AS (
  SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_meta WHERE song_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY modified_at DESC, file_path DESC, body DESC) AS r
  FROM parsed WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL
    AND year IS NOT NULL AND duration IS NOT NULL
)
SELECT song_id, title, artist_id, year, duration FROM songs
WHERE song_id NOT IN (SELECT song_id FROM ranked)
UNION
SELECT song_id, title, artist_id, year, duration FROM ranked WHERE r = 1
