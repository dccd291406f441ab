-- Rows of the users dimension per level; a NULL level counts 0.
WITH users AS (
  SELECT DISTINCT CAST(NULLIF(userId, '') AS INTEGER) AS user_id, firstName AS first_name,
         lastName AS last_name, gender, level
  FROM listen_events WHERE page = 'NextSong' AND userId <> ''
)
SELECT level, CAST(count(level) AS BIGINT) AS count FROM users GROUP BY level
