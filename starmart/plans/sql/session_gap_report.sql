-- Gaps between a user's consecutive lines per whole minute, and the sessions each would give.
WITH lines AS (
  SELECT DISTINCT ON (file_path, line_no) userId, ts FROM listen_events WHERE userId <> ''
), gaps AS (
  SELECT (ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts)) // 60000 AS gap_minutes FROM lines
), counted AS (
  SELECT gap_minutes, count(*) AS gaps FROM gaps WHERE gap_minutes IS NOT NULL GROUP BY ALL
)
SELECT gap_minutes, gaps, CAST((SELECT count(DISTINCT userId) FROM lines)
       + sum(gaps) OVER (ORDER BY gap_minutes DESC) AS BIGINT) AS sessions
FROM counted
