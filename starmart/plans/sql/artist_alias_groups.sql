-- Connected components of artist ids linked by a shared exact name.
WITH RECURSIVE links AS (
  SELECT DISTINCT artist_id AS a, artist_name AS n FROM song_meta
  WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
), edges AS (
  SELECT DISTINCT x.a AS a, y.a AS b FROM links x JOIN links y ON x.n = y.n
), reach(a, b) AS (
  SELECT a, b FROM edges
  UNION
  SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a
)
SELECT a AS artist_id, min(b) AS group_id, CAST(count(DISTINCT b) AS BIGINT) AS group_size
FROM reach GROUP BY a
