-- (artist, song) pairs holding at least 1% of all play events, with their counts.
WITH pairs AS (
  SELECT artist, song, count(*) AS plays FROM listen_events WHERE page = 'NextSong' GROUP BY artist, song
)
SELECT artist, song, CAST(plays AS DOUBLE) AS plays FROM pairs
WHERE plays >= 0.01 * (SELECT sum(plays) FROM pairs)
