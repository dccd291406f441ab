-- One row per logged-in user with the attributes of the latest event.
WITH ranked AS (
  SELECT CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender,
         level, ts,
         row_number() OVER (PARTITION BY userId ORDER BY ts DESC, file_path DESC, line_no DESC) AS r
  FROM listen_events WHERE userId <> ''
)
SELECT user_id, first_name, last_name, gender, level, epoch_ms(ts) AS as_of FROM ranked WHERE r = 1
