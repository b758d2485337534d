-- Weekly ride volumes per present city by segment, with home and joint-competitor shares.
WITH a AS (
  SELECT rtrim(city) AS city, m.yearweek, count(*) AS n,
    count(*) FILTER (WHERE active_joint = 1) AS joint_n, count(*) FILTER (WHERE active_joint = 0) AS exclusive_n,
    sum(snapp_ride) + sum(coalesce(tapsi_ride, 0)) AS total_rides, sum(snapp_ride) AS snapp_rides,
    sum(snapp_ride) FILTER (WHERE active_joint = 0) AS snapp_rides_exclusive,
    sum(snapp_ride) FILTER (WHERE active_joint = 1) AS snapp_rides_joint,
    sum(tapsi_ride) FILTER (WHERE active_joint = 1) AS tapsi_rides_joint
  FROM short_main m LEFT JOIN short_rare r ON m.recordID = r.recordID
  WHERE rtrim(city) <> '' AND m.yearweek IS NOT NULL
  GROUP BY rtrim(city), m.yearweek
)
SELECT *, CASE WHEN total_rides > 0 THEN 100.0::DOUBLE * snapp_rides / total_rides END AS snapp_share_pct,
  CASE WHEN total_rides > 0 THEN 100.0::DOUBLE * tapsi_rides_joint / total_rides END AS tapsi_share_pct
FROM a
