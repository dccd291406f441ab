-- Distinct user attribute tuples of play events with a user id.
SELECT DISTINCT CAST(NULLIF(userId, '') AS INTEGER) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong' AND userId <> ''
