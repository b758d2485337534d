-- Six persona dimensions per (week, city) with shares of the (yearweek, city) and sort keys.
WITH r AS (SELECT *, rtrim(city) AS c FROM short_main WHERE city IS NOT NULL),
u AS (
  SELECT yearweek, weeknumber, c AS city, 'Activity Type' AS dimension, rtrim(active_time) AS category FROM r
  UNION ALL SELECT yearweek, weeknumber, c, 'Age Group', rtrim(age_group) FROM r
  UNION ALL SELECT yearweek, weeknumber, c, 'Education', CAST(CAST(edu AS BIGINT) AS STRING) FROM r
  UNION ALL SELECT yearweek, weeknumber, c, 'Marital Status', CAST(CAST(marr_stat AS BIGINT) AS STRING) FROM r
  UNION ALL SELECT yearweek, weeknumber, c, 'Gender', rtrim(gender) FROM r
  UNION ALL SELECT yearweek, weeknumber, c, 'Cooperation Type', rtrim(cooperation_type) FROM r
), a AS (SELECT yearweek, weeknumber, city, dimension, category, count(*) AS n FROM u WHERE category <> '' GROUP BY ALL)
SELECT a.*, CAST(sum(n) OVER (PARTITION BY yearweek, city, dimension) AS BIGINT) AS total,
  100.0::DOUBLE * n / sum(n) OVER (PARTITION BY yearweek, city, dimension) AS share_pct,
  CASE
    WHEN dimension = 'Activity Type' THEN CASE category WHEN 'few hours/month' THEN 1 WHEN '<20hour/mo' THEN 2 WHEN '5_20hour/week' THEN 3 WHEN '20_40h/week' THEN 4 WHEN '>40h/week' THEN 5 WHEN '8_12hour/day' THEN 6 WHEN '>12h/day' THEN 7 ELSE 99 END
    WHEN dimension = 'Age Group' THEN CASE category WHEN '18_to_35' THEN 1 WHEN 'more_than_35' THEN 2 ELSE 99 END
    WHEN dimension IN ('Education', 'Marital Status') THEN CASE category WHEN '0' THEN 1 WHEN '1' THEN 2 ELSE 99 END
    WHEN dimension = 'Gender' THEN CASE category WHEN 'Female' THEN 1 WHEN 'Male' THEN 2 ELSE 99 END
    WHEN dimension = 'Cooperation Type' THEN CASE category WHEN 'Full-Time' THEN 1 WHEN 'Part-Time' THEN 2 ELSE 99 END
    ELSE 99 END AS sort_key
FROM a
