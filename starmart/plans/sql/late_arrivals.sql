-- Per file date: rows whose file is dated after the event's UTC day.
WITH dated AS (
  SELECT CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE) AS file_date,
         CAST(make_timestamp(ts * 1000) AS DATE) AS event_date
  FROM listen_events
)
SELECT file_date, CAST(count(*) AS BIGINT) AS late_rows,
       CAST(max(date_diff('day', event_date, file_date)) AS INTEGER) AS max_delay_days
FROM dated WHERE file_date > event_date GROUP BY file_date
