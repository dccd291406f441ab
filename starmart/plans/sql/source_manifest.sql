-- One row per delivered file: kind, line count, byte size, latest modification time.
WITH log_lines AS (
  SELECT DISTINCT ON (file_path, line_no) file_path, line_no, line, modified_at FROM log_json
), logs AS (
  SELECT file_path AS path, 'log' AS kind, CAST(count(*) AS BIGINT) AS line_count,
         CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS byte_size, max(modified_at) AS modified_at
  FROM log_lines GROUP BY file_path
), song_sizes AS (
  SELECT file_path, CAST(sum(octet_length(encode(body)) + 1) AS BIGINT) AS byte_size
  FROM (SELECT DISTINCT file_path, body FROM song_json) GROUP BY file_path
), songs AS (
  SELECT s.file_path AS path, 'song' AS kind, CAST(1 AS BIGINT) AS line_count, z.byte_size,
         max(s.modified_at) AS modified_at
  FROM song_json s JOIN song_sizes z ON s.file_path = z.file_path GROUP BY s.file_path, z.byte_size
)
SELECT * FROM logs UNION ALL SELECT * FROM songs
