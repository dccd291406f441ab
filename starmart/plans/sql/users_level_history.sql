-- Runs of equal level per user, each valid until the next run starts.
WITH ev AS (
  SELECT CAST(userId AS INTEGER) AS user_id, ts, file_path, line_no, level,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, file_path, line_no) AS prev,
         row_number() OVER (PARTITION BY userId ORDER BY ts, file_path, line_no) AS pos
  FROM listen_events WHERE userId <> ''
), starts AS (
  SELECT user_id, ts, file_path, line_no, level FROM ev
  WHERE pos = 1 OR prev IS DISTINCT FROM level
)
SELECT user_id, level, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER (PARTITION BY user_id ORDER BY ts, file_path, line_no)) AS valid_to
FROM starts
