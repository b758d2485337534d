-- Home satisfaction by time on the platform as three curves; a curve with values for under half of the codes is dropped.
WITH t AS (SELECT * FROM {{satisfaction_by_tenure}}),
u AS (SELECT 'fare' AS series, snapp_age, n, snapp_fare_avg AS value FROM t
      UNION ALL SELECT 'income', snapp_age, n, snapp_income_avg FROM t
      UNION ALL SELECT 'overall', snapp_age, n, snapp_overall_avg FROM t),
c AS (SELECT *, count(value) OVER (PARTITION BY series) AS points, count(*) OVER (PARTITION BY series) AS codes FROM u)
SELECT series, snapp_age, n, value,
  CASE snapp_age WHEN 'less_than_1_month' THEN 1 WHEN '1_to_3_months' THEN 2 WHEN 'less_than_3_months' THEN 3 WHEN '3_to_6_months' THEN 4 WHEN '6_months_to_1_year' THEN 5
    WHEN '6_to_12_months' THEN 6 WHEN '1_to_2_years' THEN 7 WHEN '2_to_3_years' THEN 8 WHEN '3_to_4_years' THEN 9 WHEN '4_to_5_years' THEN 10
    WHEN '5_to_6_years' THEN 11 WHEN '6_to_7_years' THEN 12 WHEN '3_to_7_years' THEN 13 WHEN 'more_than_7_years' THEN 14 ELSE 99 END AS tenure_rank
FROM c WHERE value IS NOT NULL AND 2 * points >= codes
