-- Respondent counts per category of ten profile dimensions.
WITH b AS (
  SELECT m.*, CASE WHEN tapsi_ride IS NULL OR tapsi_ride = 0 THEN 'Snapp Exclusive' ELSE 'Joint' END AS driver_type
  FROM short_main m LEFT JOIN short_rare r ON m.recordID = r.recordID
), u AS (
  SELECT 'age' AS dimension, rtrim(age) AS category FROM b
  UNION ALL SELECT 'age_group', rtrim(age_group) FROM b
  UNION ALL SELECT 'gender', rtrim(gender) FROM b
  UNION ALL SELECT 'cooperation_type', rtrim(cooperation_type) FROM b
  UNION ALL SELECT 'education', rtrim(education) FROM b
  UNION ALL SELECT 'marital_status', rtrim(marital_status) FROM b
  UNION ALL SELECT 'original_job', rtrim(original_job) FROM b
  UNION ALL SELECT 'active_time', rtrim(active_time) FROM b
  UNION ALL SELECT 'driver_type', driver_type FROM b
  UNION ALL SELECT 'city', rtrim(city) FROM b
)
SELECT dimension, category, count(*) AS n FROM u WHERE category <> '' GROUP BY dimension, category
