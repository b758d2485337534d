-- Competitor-messaged drivers by inactivity bucket, with the signup-joint messaged total of the (yearweek, city).
WITH r AS (
  SELECT yearweek, weeknumber, rtrim(city) AS city, rtrim(tapsi_inactive_b4_incentive) AS bucket, joint_by_signup
  FROM short_main WHERE city IS NOT NULL AND rtrim(tapsi_gotmessage_text_incentive) = 'Yes'
), t AS (
  SELECT yearweek, city, count(*) FILTER (WHERE joint_by_signup = 1) AS n_total FROM r GROUP BY ALL
), a AS (
  SELECT yearweek, weeknumber, city, bucket, count(*) AS n FROM r WHERE bucket <> '' AND yearweek IS NOT NULL GROUP BY ALL
)
SELECT a.yearweek, a.weeknumber, a.city, a.bucket,
  CASE a.bucket WHEN 'Same Day' THEN 1 WHEN '1_3 Day Before' THEN 2 WHEN '3_7 Days Before' THEN 3 WHEN '8_14 Days Before' THEN 4
    WHEN '15_30 Days_Before' THEN 5 WHEN '1_2 Month Before' THEN 6 WHEN '2_3 Month Before' THEN 7 WHEN '3_6Month Before' THEN 8 WHEN '>6 Month Before' THEN 9 ELSE 99 END AS sort_key,
  a.n, t.n_total
FROM a JOIN t ON a.yearweek = t.yearweek AND a.city = t.city
