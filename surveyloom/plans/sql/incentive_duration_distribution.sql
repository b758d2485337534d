-- Incentive active-duration buckets per platform and (week, city); both platforms over all drivers.
WITH r AS (SELECT *, rtrim(city) AS c FROM short_main WHERE city IS NOT NULL),
u AS (
  SELECT yearweek, weeknumber, c AS city, 'Snapp' AS platform, rtrim(snapp_incentive_active_duration) AS bucket FROM r
  UNION ALL SELECT yearweek, weeknumber, c, 'Tapsi', rtrim(tapsi_incentive_active_duration) FROM r
), a AS (SELECT yearweek, weeknumber, city, platform, bucket, count(*) AS n FROM u WHERE bucket <> '' GROUP BY ALL)
SELECT a.*, CAST(sum(n) OVER (PARTITION BY yearweek, city, platform) AS BIGINT) AS total,
  100.0::DOUBLE * n / sum(n) OVER (PARTITION BY yearweek, city, platform) AS share_pct,
  CASE bucket WHEN 'Few Hours' THEN 1 WHEN '1 Day' THEN 2 WHEN '1_6 Days' THEN 3 WHEN '7 Days' THEN 4 WHEN '>7 Days' THEN 5 ELSE 99 END AS sort_key
FROM a
