-- Incidence of each home incentive type among respondents with a non-NULL flag.
WITH u AS (
  SELECT 'Pay After Ride' AS incentive_type, snapp_incentive_type__pay_after_ride AS f FROM wide_main
  UNION ALL SELECT 'Pay After Income', snapp_incentive_type__pay_after_income FROM wide_main
  UNION ALL SELECT 'Income Guarantee', snapp_incentive_type__income_guarantee FROM wide_main
  UNION ALL SELECT 'Ride-Based Commission-free', snapp_incentive_type__ride_based_commission_free FROM wide_main
  UNION ALL SELECT 'Earning-based Commission-free', snapp_incentive_type__earning_based_commission_free FROM wide_main
  UNION ALL SELECT 'Commission Free on some trips', snapp_incentive_type__commission_free_on_some_trips FROM wide_main
)
SELECT incentive_type, CAST(sum(f) AS BIGINT) AS n_selected, count(f) AS n_answered,
  100.0::DOUBLE * sum(f) / count(f) AS pct
FROM u GROUP BY incentive_type HAVING count(f) > 0
