-- Unweighted mean of the all-drivers home fare rating across cities in the latest week, gated on 30 responses.
WITH v AS (SELECT * FROM {{satisfaction_review}} WHERE segment = 'All Drivers'),
w AS (SELECT * FROM v WHERE yearweek = (SELECT max(yearweek) FROM v))
SELECT yearweek, CAST(sum(n) AS BIGINT) AS base_sum,
  CASE WHEN sum(n) >= 30 THEN avg(snapp_all_fare_avg) END AS value
FROM w GROUP BY yearweek
