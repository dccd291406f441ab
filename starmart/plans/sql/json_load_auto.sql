-- Song files loaded by key name, every row kept.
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
)
SELECT song_id, artist_id, artist_latitude, artist_longitude, artist_location, artist_name, duration, num_songs, title, year FROM parsed
