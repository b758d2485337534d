-- Weekly national home and joint-competitor shares of all rides.
WITH a AS (SELECT yearweek, sum(total_rides) AS total, sum(snapp_rides) AS snapp, sum(tapsi_rides_joint) AS tapsi_joint
           FROM {{ride_share_by_city_week}} GROUP BY yearweek)
SELECT *, CASE WHEN total > 0 THEN 100.0::DOUBLE * snapp / total END AS snapp_pct,
  CASE WHEN total > 0 THEN 100.0::DOUBLE * tapsi_joint / total END AS tapsi_pct FROM a
