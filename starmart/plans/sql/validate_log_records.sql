-- Rows breaking each of the six log record rules.
SELECT 'play_without_song' AS rule, CAST(count(*) FILTER (WHERE page = 'NextSong' AND (artist IS NULL OR song IS NULL OR length IS NULL)) AS BIGINT) AS violations FROM listen_events
UNION ALL SELECT 'song_without_play', count(*) FILTER (WHERE page <> 'NextSong' AND (artist IS NOT NULL OR song IS NOT NULL OR length IS NOT NULL)) FROM listen_events
UNION ALL SELECT 'bad_user_id', count(*) FILTER (WHERE userId <> '' AND NOT regexp_full_match(userId, '[0-9]{1,10}')) FROM listen_events
UNION ALL SELECT 'anonymous_with_user', count(*) FILTER (WHERE auth IN ('Logged Out', 'Guest') AND userId <> '') FROM listen_events
UNION ALL SELECT 'bad_level', count(*) FILTER (WHERE level NOT IN ('free', 'paid')) FROM listen_events
UNION ALL SELECT 'bad_length', count(*) FILTER (WHERE length IS NOT NULL AND NOT length > 0) FROM listen_events
