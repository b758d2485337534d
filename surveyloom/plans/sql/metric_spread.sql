-- Lowest and highest of four home rating means per demographic category, when two or more exist.
WITH v AS (SELECT *, (snapp_fare_avg IS NOT NULL)::INT + (snapp_req_avg IS NOT NULL)::INT
             + (snapp_income_avg IS NOT NULL)::INT + (snapp_overall_avg IS NOT NULL)::INT AS k
           FROM {{satisfaction_by_demographics}})
SELECT dimension, category,
  CASE WHEN k >= 2 THEN least(snapp_fare_avg, snapp_req_avg, snapp_income_avg, snapp_overall_avg) END AS lo,
  CASE WHEN k >= 2 THEN greatest(snapp_fare_avg, snapp_req_avg, snapp_income_avg, snapp_overall_avg) END AS hi
FROM v
