-- Ride volumes by segment and shares of all rides per (week, city); missing rides count as 0.
WITH a AS (
  SELECT yearweek, weeknumber, rtrim(city) AS city, count(*) AS n,
    count(*) FILTER (WHERE active_joint = 1) AS n_joint, count(*) FILTER (WHERE active_joint = 0) AS n_excl,
    coalesce(sum(snapp_ride), 0) + coalesce(sum(tapsi_ride), 0) AS total,
    coalesce(sum(snapp_ride), 0) AS snapp_rides,
    coalesce(sum(snapp_ride) FILTER (WHERE active_joint = 0), 0) AS snapp_rides_e,
    coalesce(sum(snapp_ride) FILTER (WHERE active_joint = 1), 0) AS snapp_rides_j,
    coalesce(sum(tapsi_ride) FILTER (WHERE active_joint = 1), 0) AS tapsi_rides_j
  FROM short_main WHERE city IS NOT NULL GROUP BY yearweek, weeknumber, rtrim(city)
)
SELECT *, 100.0::DOUBLE * snapp_rides / nullif(total, 0) AS snapp_pct, 100.0::DOUBLE * snapp_rides_e / nullif(total, 0) AS snapp_e_pct,
  100.0::DOUBLE * snapp_rides_j / nullif(total, 0) AS snapp_j_pct, 100.0::DOUBLE * tapsi_rides_j / nullif(total, 0) AS tapsi_j_pct
FROM a
