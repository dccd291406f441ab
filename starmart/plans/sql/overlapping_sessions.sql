-- Pairs of sessions at one location that overlap in time.
WITH sessions AS (
  SELECT location, CAST(userId AS INTEGER) AS u, sessionId AS s, min(ts) AS f, max(ts) AS t
  FROM listen_events WHERE userId <> '' AND location IS NOT NULL GROUP BY ALL
)
SELECT a.location, a.u AS user_a, a.s AS session_a, b.u AS user_b, b.s AS session_b,
       least(a.t, b.t) - greatest(a.f, b.f) AS overlap_ms
FROM sessions a JOIN sessions b
  ON a.location = b.location AND (a.u, a.s) < (b.u, b.s) AND a.f <= b.t AND b.f <= a.t
