-- Part-time shares by segment and rides per driver per (week, city); missing rides count as 0.
SELECT yearweek, weeknumber, rtrim(city) AS city, count(*) AS n,
  count(*) FILTER (WHERE active_joint = 1) AS n_joint, count(*) FILTER (WHERE active_joint = 0) AS n_excl,
  100.0::DOUBLE * count(*) FILTER (WHERE active_joint = 1 AND rtrim(cooperation_type) = 'Part-Time') / nullif(count(*) FILTER (WHERE active_joint = 1), 0) AS parttime_joint_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE active_joint = 0 AND rtrim(cooperation_type) = 'Part-Time') / nullif(count(*) FILTER (WHERE active_joint = 0), 0) AS parttime_excl_pct,
  coalesce(sum(snapp_ride) FILTER (WHERE active_joint = 1), 0) / nullif(count(*) FILTER (WHERE active_joint = 1), 0) AS snapp_rides_per_joint,
  coalesce(sum(tapsi_ride) FILTER (WHERE active_joint = 1), 0) / nullif(count(*) FILTER (WHERE active_joint = 1), 0) AS tapsi_rides_per_joint,
  coalesce(sum(snapp_ride), 0) / count(*) AS snapp_rides_per_driver
FROM short_main WHERE city IS NOT NULL GROUP BY yearweek, weeknumber, rtrim(city)
