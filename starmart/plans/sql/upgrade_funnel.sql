-- How many of the three pages each user saw in order, within a day.
WITH v AS (SELECT DISTINCT userId, page, ts FROM listen_events WHERE userId <> ''),
two AS (
  SELECT h.userId, h.ts AS h, u.ts AS u FROM v h JOIN v u
    ON h.userId = u.userId AND h.page = 'Home' AND u.page = 'Upgrade' AND u.ts > h.ts AND u.ts - h.ts <= 86400000
), three AS (
  SELECT two.userId, min(s.ts) AS s FROM two JOIN v s
    ON s.userId = two.userId AND s.page = 'Submit Upgrade' AND s.ts > two.u AND s.ts - two.h <= 86400000
  GROUP BY two.userId
)
SELECT CAST(userId AS INTEGER) AS user_id,
       CASE WHEN userId IN (SELECT userId FROM three) THEN 3 WHEN userId IN (SELECT userId FROM two) THEN 2
            WHEN userId IN (SELECT userId FROM v WHERE page = 'Home') THEN 1 ELSE 0 END AS steps,
       make_timestamp(s * 1000) AS submitted_at
FROM (SELECT DISTINCT userId FROM v) LEFT JOIN three USING (userId)
