-- Events whose level differs from the same user's previous event.
WITH ev AS (
  SELECT CAST(userId AS INTEGER) AS user_id, ts, level,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, file_path, line_no) AS prev
  FROM listen_events WHERE userId <> ''
)
SELECT user_id, epoch_ms(ts) AS changed_at, prev AS from_level, level AS to_level
FROM ev WHERE prev IS NOT NULL AND prev IS DISTINCT FROM level
