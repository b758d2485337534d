-- Weekly count and within-week share of the app used on the last home trip.
WITH a AS (
  SELECT m.yearweek, rtrim(snapp_last_trip_navigation) AS app, count(*) AS n
  FROM short_main m LEFT JOIN short_rare r ON m.recordID = r.recordID
  WHERE m.yearweek IS NOT NULL AND rtrim(snapp_last_trip_navigation) <> ''
  GROUP BY ALL
)
SELECT *, 100.0::DOUBLE * n / sum(n) OVER (PARTITION BY yearweek) AS share_pct FROM a
