-- Share of each week's new listeners who play songs in later weeks.
WITH weeks AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
  FROM listen_events WHERE page = 'NextSong' AND userId <> ''
), cohorts AS (SELECT *, min(week) OVER (PARTITION BY userId) AS cohort_week FROM weeks),
sizes AS (SELECT cohort_week, count(DISTINCT userId) AS size FROM cohorts GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS users,
       count(*) / any_value(size) AS retention
FROM cohorts JOIN sizes USING (cohort_week) GROUP BY cohort_week, week
