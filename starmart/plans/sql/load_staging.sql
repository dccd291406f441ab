-- Row counts of the two staging tables.
SELECT 'staging_events' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM listen_events
UNION ALL SELECT 'staging_songs', count(*) FROM song_meta
