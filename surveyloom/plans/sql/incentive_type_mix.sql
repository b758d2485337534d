-- Messaging reach and incentive-type mix for exclusive-home, joint-home and joint-competitor segments.
WITH r AS (
  SELECT m.yearweek, m.weeknumber, rtrim(m.city) AS city, m.active_joint,
    rtrim(m.snapp_gotmessage_text_incentive) = 'Yes' AS sm, rtrim(m.tapsi_gotmessage_text_incentive) = 'Yes' AS tm,
    w.snapp_incentive_type__pay_after_ride, w.snapp_incentive_type__pay_after_income, w.snapp_incentive_type__income_guarantee,
    w.snapp_incentive_type__ride_based_commission_free, w.snapp_incentive_type__earning_based_commission_free, w.snapp_incentive_type__commission_free_on_some_trips,
    w.tapsi_incentive_type__pay_after_ride, w.tapsi_incentive_type__pay_after_income, w.tapsi_incentive_type__income_guarantee,
    w.tapsi_incentive_type__ride_based_commission_free, w.tapsi_incentive_type__earning_based_commission_free, w.tapsi_incentive_type__commission_free_on_some_trips
  FROM short_main m LEFT JOIN wide_main w ON m.recordID = w.recordID WHERE m.city IS NOT NULL
), u AS (
  SELECT yearweek, weeknumber, city, 'excl_snapp' AS segment, coalesce(active_joint = 0, false) AS seg, coalesce(sm, false) AS msg,
    snapp_incentive_type__pay_after_ride AS f1, snapp_incentive_type__pay_after_income AS f2, snapp_incentive_type__income_guarantee AS f3,
    snapp_incentive_type__ride_based_commission_free AS f4, snapp_incentive_type__earning_based_commission_free AS f5,
    snapp_incentive_type__commission_free_on_some_trips AS f6 FROM r
  UNION ALL SELECT yearweek, weeknumber, city, 'joint_snapp', coalesce(active_joint = 1, false), coalesce(sm, false),
    snapp_incentive_type__pay_after_ride, snapp_incentive_type__pay_after_income, snapp_incentive_type__income_guarantee,
    snapp_incentive_type__ride_based_commission_free, snapp_incentive_type__earning_based_commission_free,
    snapp_incentive_type__commission_free_on_some_trips FROM r
  UNION ALL SELECT yearweek, weeknumber, city, 'joint_tapsi', coalesce(active_joint = 1, false), coalesce(tm, false),
    tapsi_incentive_type__pay_after_ride, tapsi_incentive_type__pay_after_income, tapsi_incentive_type__income_guarantee,
    tapsi_incentive_type__ride_based_commission_free, tapsi_incentive_type__earning_based_commission_free,
    tapsi_incentive_type__commission_free_on_some_trips FROM r
)
SELECT yearweek, weeknumber, city, segment, count(*) FILTER (WHERE seg) AS size, count(*) FILTER (WHERE seg AND msg) AS n_msg,
  100.0::DOUBLE * count(*) FILTER (WHERE seg AND msg) / nullif(count(*) FILTER (WHERE seg), 0) AS msg_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE seg AND msg AND f1 = 1) / nullif(count(*) FILTER (WHERE seg AND msg), 0) AS pct_pay_after_ride,
  100.0::DOUBLE * count(*) FILTER (WHERE seg AND msg AND f2 = 1) / nullif(count(*) FILTER (WHERE seg AND msg), 0) AS pct_pay_after_income,
  100.0::DOUBLE * count(*) FILTER (WHERE seg AND msg AND f3 = 1) / nullif(count(*) FILTER (WHERE seg AND msg), 0) AS pct_income_guarantee,
  100.0::DOUBLE * count(*) FILTER (WHERE seg AND msg AND f4 = 1) / nullif(count(*) FILTER (WHERE seg AND msg), 0) AS pct_ride_based_cf,
  100.0::DOUBLE * count(*) FILTER (WHERE seg AND msg AND f5 = 1) / nullif(count(*) FILTER (WHERE seg AND msg), 0) AS pct_earning_based_cf,
  100.0::DOUBLE * count(*) FILTER (WHERE seg AND msg AND f6 = 1) / nullif(count(*) FILTER (WHERE seg AND msg), 0) AS pct_cf_some_trips
FROM u GROUP BY ALL
