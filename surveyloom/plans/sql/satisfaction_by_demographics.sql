-- Rating means by (dimension, category) of four demographic dimensions; gate of 10 rows.
WITH b AS (
  SELECT m.*, r.tapsi_overall_satisfaction_tapsi,
    CASE WHEN tapsi_ride IS NULL OR tapsi_ride = 0 THEN 'Snapp Exclusive' ELSE 'Joint' END AS driver_type
  FROM short_main m LEFT JOIN short_rare r ON m.recordID = r.recordID
), u AS (
  SELECT 'age_group' AS dimension, rtrim(age_group) AS category, * FROM b
  UNION ALL SELECT 'cooperation_type', rtrim(cooperation_type), * FROM b
  UNION ALL SELECT 'driver_type', driver_type, * FROM b
  UNION ALL SELECT 'gender', rtrim(gender), * FROM b
)
SELECT dimension, category, count(*) AS n,
  avg(snapp_fare_satisfaction) AS snapp_fare_avg, avg(snapp_req_count_satisfaction) AS snapp_req_avg,
  avg(snapp_income_satisfaction) AS snapp_income_avg, avg(snapp_overall_satisfaction_snapp) AS snapp_overall_avg,
  avg(tapsi_fare_satisfaction) AS tapsi_fare_avg, avg(tapsi_overall_satisfaction_tapsi) AS tapsi_overall_avg,
  avg(snapp_ride) AS snapp_ride_avg
FROM u WHERE category <> ''
GROUP BY dimension, category HAVING count(*) >= 10
