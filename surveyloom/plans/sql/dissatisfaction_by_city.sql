-- Reasons for low incentive satisfaction (rating below 4) per (week, city) and platform.
WITH r AS (
  SELECT m.yearweek, m.weeknumber, rtrim(m.city) AS city, m.active_joint = 1 AS j,
    coalesce(m.snapp_overall_incentive_satisfaction < 4, false) AS ls,
    coalesce(m.active_joint = 1 AND m.tapsi_overall_incentive_satisfaction < 4, false) AS lt,
    w.snapp_last_incentive_unsatisfaction__not_available, w.snapp_last_incentive_unsatisfaction__improper_amount, w.snapp_last_incentive_unsatisfaction__no_time_todo, w.snapp_last_incentive_unsatisfaction__difficult, w.snapp_last_incentive_unsatisfaction__non_payment,
    w.tapsi_incentive_unsatisfaction__not_available, w.tapsi_incentive_unsatisfaction__improper_amount, w.tapsi_incentive_unsatisfaction__no_time_todo, w.tapsi_incentive_unsatisfaction__difficult, w.tapsi_incentive_unsatisfaction__non_payment
  FROM short_main m LEFT JOIN wide_main w ON m.recordID = w.recordID WHERE m.city IS NOT NULL
)
SELECT yearweek, weeknumber, city, count(*) AS n, count(*) FILTER (WHERE j) AS n_joint,
  count(*) FILTER (WHERE ls) AS n_low_snapp, count(*) FILTER (WHERE lt) AS n_low_tapsi,
  100.0::DOUBLE * count(*) FILTER (WHERE ls AND snapp_last_incentive_unsatisfaction__not_available = 1) / nullif(count(*) FILTER (WHERE ls), 0) AS snapp_not_available_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE ls AND snapp_last_incentive_unsatisfaction__improper_amount = 1) / nullif(count(*) FILTER (WHERE ls), 0) AS snapp_improper_amount_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE ls AND snapp_last_incentive_unsatisfaction__no_time_todo = 1) / nullif(count(*) FILTER (WHERE ls), 0) AS snapp_no_time_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE ls AND snapp_last_incentive_unsatisfaction__difficult = 1) / nullif(count(*) FILTER (WHERE ls), 0) AS snapp_difficult_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE ls AND snapp_last_incentive_unsatisfaction__non_payment = 1) / nullif(count(*) FILTER (WHERE ls), 0) AS snapp_non_payment_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE lt AND tapsi_incentive_unsatisfaction__not_available = 1) / nullif(count(*) FILTER (WHERE lt), 0) AS tapsi_not_available_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE lt AND tapsi_incentive_unsatisfaction__improper_amount = 1) / nullif(count(*) FILTER (WHERE lt), 0) AS tapsi_improper_amount_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE lt AND tapsi_incentive_unsatisfaction__no_time_todo = 1) / nullif(count(*) FILTER (WHERE lt), 0) AS tapsi_no_time_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE lt AND tapsi_incentive_unsatisfaction__difficult = 1) / nullif(count(*) FILTER (WHERE lt), 0) AS tapsi_difficult_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE lt AND tapsi_incentive_unsatisfaction__non_payment = 1) / nullif(count(*) FILTER (WHERE lt), 0) AS tapsi_non_payment_pct
FROM r GROUP BY yearweek, weeknumber, city
