-- The stage at which GPS fails, and fares left unpaid by passengers, per (yearweek, city) and platform.
WITH j AS (
  SELECT m.yearweek, rtrim(m.city) AS city, 'Snapp' AS platform, nullif(rtrim(r.snapp_gps_stage), '') AS g,
    r.snapp_unpaid_by_passenger_count AS u, nullif(rtrim(r.snapp_compensate_unpaid_by_passenger), '') AS c
  FROM short_main m JOIN short_rare r ON m.recordID = r.recordID WHERE rtrim(m.city) <> ''
  UNION ALL SELECT m.yearweek, rtrim(m.city) AS city, 'Tapsi' AS platform, nullif(rtrim(r.tapsi_gps_stage), '') AS g,
    r.tapsi_unpaid_by_passenger_count AS u, nullif(rtrim(r.tapsi_compensate_unpaid_by_passenger), '') AS c
  FROM short_main m JOIN short_rare r ON m.recordID = r.recordID WHERE rtrim(m.city) <> ''
)
SELECT yearweek, city, platform, count(g) AS gps_n,
  100.0::DOUBLE * count(*) FILTER (WHERE g = 'Before Accept') / nullif(count(g), 0) AS before_accept_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE g = 'On the way to origin') / nullif(count(g), 0) AS to_origin_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE g = 'During Trip') / nullif(count(g), 0) AS during_trip_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE g = 'Never') / nullif(count(g), 0) AS never_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE g NOT IN ('Before Accept', 'On the way to origin', 'During Trip', 'Never')) / nullif(count(g), 0) AS other_pct,
  count(u) AS unpaid_n, 100.0::DOUBLE * count(*) FILTER (WHERE u > 0) / nullif(count(u), 0) AS unpaid_pct, avg(u) AS unpaid_avg,
  count(c) AS compensated_n, 100.0::DOUBLE * count(*) FILTER (WHERE c = 'Yes') / nullif(count(c), 0) AS compensated_pct
FROM j GROUP BY ALL
