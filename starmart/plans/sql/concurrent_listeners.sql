-- Users listening in each second, where the number changes.
WITH plays AS (
  SELECT DISTINCT userId, ts // 1000 AS s, ts // 1000 + CAST(ceil(length) AS BIGINT) AS e
  FROM listen_events WHERE page = 'NextSong' AND userId <> '' AND length > 0
), seen AS (
  SELECT *, max(e) OVER (PARTITION BY userId ORDER BY s, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM plays
), pieces AS (
  SELECT greatest(s, covered) AS s, e FROM seen WHERE covered IS NULL OR e > covered
), steps AS (
  SELECT second, sum(step) AS step
  FROM (SELECT s AS second, 1 AS step FROM pieces UNION ALL SELECT e, -1 FROM pieces)
  GROUP BY second HAVING sum(step) <> 0
)
SELECT make_timestamp(second * 1000000) AS at_second, CAST(sum(step) OVER (ORDER BY second) AS BIGINT) AS listeners
FROM steps
