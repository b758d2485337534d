-- Count and share of categories of four profile dimensions per present city.
WITH b AS (
  SELECT rtrim(city) AS city, m.cooperation_type, m.age_group, m.gender, m.active_time
  FROM short_main m LEFT JOIN short_rare r ON m.recordID = r.recordID WHERE rtrim(city) <> ''
), u AS (
  SELECT city, 'cooperation_type' AS dimension, rtrim(cooperation_type) AS category FROM b
  UNION ALL SELECT city, 'age_group', rtrim(age_group) FROM b
  UNION ALL SELECT city, 'gender', rtrim(gender) FROM b
  UNION ALL SELECT city, 'active_time', rtrim(active_time) FROM b
), a AS (SELECT city, dimension, category, count(*) AS n FROM u WHERE category <> '' GROUP BY ALL)
SELECT *, 100.0::DOUBLE * n / sum(n) OVER (PARTITION BY city, dimension) AS share_pct FROM a
