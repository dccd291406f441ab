-- Each log row's ts as a whole-second start time and as an instant in milliseconds.
SELECT file_path, line_no, ts, make_timestamp((ts // 1000) * 1000000) AS start_time,
       epoch_ms(ts) AS event_time
FROM listen_events
