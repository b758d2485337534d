-- National reasons for low incentive satisfaction per week over three overlapping segments.
WITH r AS (
  SELECT m.yearweek AS yw, m.weeknumber AS wn, coalesce(m.active_joint = 1, false) AS j,
    coalesce(m.snapp_overall_incentive_satisfaction < 4, false) AS ls,
    coalesce(m.active_joint = 1 AND m.tapsi_overall_incentive_satisfaction < 4, false) AS lt, w.*
  FROM short_main m LEFT JOIN wide_main w ON m.recordID = w.recordID WHERE m.city IS NOT NULL
), u AS (
  SELECT yw, wn, 1 AS segment_id, 'All Snapp' AS segment, true AS seg, ls AS low,
    snapp_last_incentive_unsatisfaction__not_available AS r1, snapp_last_incentive_unsatisfaction__improper_amount AS r2,
    snapp_last_incentive_unsatisfaction__no_time_todo AS r3, snapp_last_incentive_unsatisfaction__difficult AS r4,
    snapp_last_incentive_unsatisfaction__non_payment AS r5 FROM r
  UNION ALL SELECT yw, wn, 2, 'Joint Snapp', j, j AND ls,
    snapp_last_incentive_unsatisfaction__not_available, snapp_last_incentive_unsatisfaction__improper_amount,
    snapp_last_incentive_unsatisfaction__no_time_todo, snapp_last_incentive_unsatisfaction__difficult,
    snapp_last_incentive_unsatisfaction__non_payment FROM r
  UNION ALL SELECT yw, wn, 3, 'Joint Tapsi', j, lt,
    tapsi_incentive_unsatisfaction__not_available, tapsi_incentive_unsatisfaction__improper_amount,
    tapsi_incentive_unsatisfaction__no_time_todo, tapsi_incentive_unsatisfaction__difficult,
    tapsi_incentive_unsatisfaction__non_payment FROM r
)
SELECT yw AS yearweek, wn AS weeknumber, segment_id, segment, count(*) FILTER (WHERE seg) AS n, count(*) FILTER (WHERE low) AS n_low,
  100.0::DOUBLE * count(*) FILTER (WHERE low AND r1 = 1) / nullif(count(*) FILTER (WHERE low), 0) AS not_available_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE low AND r2 = 1) / nullif(count(*) FILTER (WHERE low), 0) AS improper_amount_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE low AND r3 = 1) / nullif(count(*) FILTER (WHERE low), 0) AS no_time_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE low AND r4 = 1) / nullif(count(*) FILTER (WHERE low), 0) AS difficult_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE low AND r5 = 1) / nullif(count(*) FILTER (WHERE low), 0) AS non_payment_pct
FROM u GROUP BY ALL
