-- Each play with the level and last other page of its user at that moment.
WITH lines AS (
  SELECT DISTINCT ON (file_path, line_no) * FROM listen_events WHERE userId <> ''
), seen AS (
  SELECT *, lag(level) OVER w AS before,
         last_value(CASE WHEN page <> 'NextSong' THEN {'page': page, 'ts': ts} END IGNORE NULLS)
           OVER (PARTITION BY userId ORDER BY ts, file_path, line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS other
  FROM lines WINDOW w AS (PARTITION BY userId ORDER BY ts, file_path, line_no)
), since AS (
  SELECT *, last_value(CASE WHEN level IS DISTINCT FROM before THEN ts END IGNORE NULLS)
           OVER (PARTITION BY userId ORDER BY ts, file_path, line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level_ts
  FROM seen
)
SELECT file_path, line_no, CAST(userId AS INTEGER) AS user_id, make_timestamp(ts * 1000) AS played_at,
       level, make_timestamp(level_ts * 1000) AS level_since, other.page AS last_page,
       make_timestamp(other.ts * 1000) AS last_page_at
FROM since WHERE page = 'NextSong'
