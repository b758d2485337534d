-- Awareness, use, satisfaction and recommendation of the platforms' car services per (yearweek, city).
WITH j AS (
  SELECT m.yearweek, rtrim(m.city) AS city, 'snappcarfix' AS service, nullif(rtrim(r.snappcarfix_familiar), '') AS f, nullif(rtrim(r.snappcarfix_use_ever), '') AS u,
    r.snappcarfix_satisfaction_overall AS s, r.snappcarfix_recommend AS c
  FROM short_main m JOIN short_rare r ON m.recordID = r.recordID WHERE rtrim(m.city) <> ''
  UNION ALL SELECT m.yearweek, rtrim(m.city) AS city, 'tapsigarage' AS service, nullif(rtrim(r.tapsigarage_familiar), '') AS f, nullif(rtrim(r.tapsigarage_use_ever), '') AS u,
    r.tapsigarage_satisfaction_overall AS s, r.tapsigarage_recommend AS c
  FROM short_main m JOIN short_rare r ON m.recordID = r.recordID WHERE rtrim(m.city) <> ''
)
SELECT yearweek, city, service,
  count(f) AS familiar_n, 100.0::DOUBLE * count(*) FILTER (WHERE f = 'Yes') / nullif(count(f), 0) AS familiar_pct,
  count(u) AS used_n, 100.0::DOUBLE * count(*) FILTER (WHERE u = 'Yes') / nullif(count(u), 0) AS used_pct,
  count(s) AS rated_n, avg(s) AS satisfaction_avg, count(c) AS recommend_n, avg(c) AS recommend_avg
FROM j GROUP BY ALL
