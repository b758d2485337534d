-- Inactivity bucket percentages per city in the latest week, gated on a signup-joint total of 30.
WITH v AS ({{inactivity_before_incentive}}), w AS (SELECT * FROM v WHERE yearweek = (SELECT max(yearweek) FROM v))
SELECT city, bucket, CAST(sum(n) AS BIGINT) AS n_sum, CAST(max(n_total) AS BIGINT) AS n_total,
  CASE WHEN max(n_total) >= 30 THEN 100.0::DOUBLE * sum(n) / nullif(max(n_total), 0) END AS pct
FROM w GROUP BY city, bucket
