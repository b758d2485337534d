-- Reach of and participation in each incentive type among messaged drivers, per (week, city) and platform.
WITH u AS (
  SELECT m.yearweek, m.weeknumber, rtrim(m.city) AS city, 'Snapp' AS platform, 'pay_after_ride' AS incentive_type,
    coalesce(rtrim(m.snapp_gotmessage_text_incentive) = 'Yes', false) AS msg, rtrim(m.snapp_incentive_participation) = 'Yes' AS part, w.snapp_incentive_type__pay_after_ride = 1 AS has
  FROM short_main m LEFT JOIN wide_main w ON m.recordID = w.recordID WHERE m.city IS NOT NULL
  UNION ALL SELECT m.yearweek, m.weeknumber, rtrim(m.city), 'Snapp', 'pay_after_income',
    coalesce(rtrim(m.snapp_gotmessage_text_incentive) = 'Yes', false), rtrim(m.snapp_incentive_participation) = 'Yes', w.snapp_incentive_type__pay_after_income = 1
  FROM short_main m LEFT JOIN wide_main w ON m.recordID = w.recordID WHERE m.city IS NOT NULL
  UNION ALL SELECT m.yearweek, m.weeknumber, rtrim(m.city), 'Snapp', 'income_guarantee',
    coalesce(rtrim(m.snapp_gotmessage_text_incentive) = 'Yes', false), rtrim(m.snapp_incentive_participation) = 'Yes', w.snapp_incentive_type__income_guarantee = 1
  FROM short_main m LEFT JOIN wide_main w ON m.recordID = w.recordID WHERE m.city IS NOT NULL
  UNION ALL SELECT m.yearweek, m.weeknumber, rtrim(m.city), 'Snapp', 'ride_based_commission_free',
    coalesce(rtrim(m.snapp_gotmessage_text_incentive) = 'Yes', false), rtrim(m.snapp_incentive_participation) = 'Yes', w.snapp_incentive_type__ride_based_commission_free = 1
  FROM short_main m LEFT JOIN wide_main w ON m.recordID = w.recordID WHERE m.city IS NOT NULL
  UNION ALL SELECT m.yearweek, m.weeknumber, rtrim(m.city), 'Snapp', 'earning_based_commission_free',
    coalesce(rtrim(m.snapp_gotmessage_text_incentive) = 'Yes', false), rtrim(m.snapp_incentive_participation) = 'Yes', w.snapp_incentive_type__earning_based_commission_free = 1
  FROM short_main m LEFT JOIN wide_main w ON m.recordID = w.recordID WHERE m.city IS NOT NULL
  UNION ALL SELECT m.yearweek, m.weeknumber, rtrim(m.city), 'Snapp', 'commission_free_on_some_trips',
    coalesce(rtrim(m.snapp_gotmessage_text_incentive) = 'Yes', false), rtrim(m.snapp_incentive_participation) = 'Yes', w.snapp_incentive_type__commission_free_on_some_trips = 1
  FROM short_main m LEFT JOIN wide_main w ON m.recordID = w.recordID WHERE m.city IS NOT NULL
  UNION ALL SELECT m.yearweek, m.weeknumber, rtrim(m.city), 'Tapsi', 'pay_after_ride',
    coalesce(rtrim(m.tapsi_gotmessage_text_incentive) = 'Yes' AND m.active_joint = 1, false), rtrim(m.tapsi_incentive_participation) = 'Yes', w.tapsi_incentive_type__pay_after_ride = 1
  FROM short_main m LEFT JOIN wide_main w ON m.recordID = w.recordID WHERE m.city IS NOT NULL
  UNION ALL SELECT m.yearweek, m.weeknumber, rtrim(m.city), 'Tapsi', 'pay_after_income',
    coalesce(rtrim(m.tapsi_gotmessage_text_incentive) = 'Yes' AND m.active_joint = 1, false), rtrim(m.tapsi_incentive_participation) = 'Yes', w.tapsi_incentive_type__pay_after_income = 1
  FROM short_main m LEFT JOIN wide_main w ON m.recordID = w.recordID WHERE m.city IS NOT NULL
  UNION ALL SELECT m.yearweek, m.weeknumber, rtrim(m.city), 'Tapsi', 'income_guarantee',
    coalesce(rtrim(m.tapsi_gotmessage_text_incentive) = 'Yes' AND m.active_joint = 1, false), rtrim(m.tapsi_incentive_participation) = 'Yes', w.tapsi_incentive_type__income_guarantee = 1
  FROM short_main m LEFT JOIN wide_main w ON m.recordID = w.recordID WHERE m.city IS NOT NULL
  UNION ALL SELECT m.yearweek, m.weeknumber, rtrim(m.city), 'Tapsi', 'ride_based_commission_free',
    coalesce(rtrim(m.tapsi_gotmessage_text_incentive) = 'Yes' AND m.active_joint = 1, false), rtrim(m.tapsi_incentive_participation) = 'Yes', w.tapsi_incentive_type__ride_based_commission_free = 1
  FROM short_main m LEFT JOIN wide_main w ON m.recordID = w.recordID WHERE m.city IS NOT NULL
  UNION ALL SELECT m.yearweek, m.weeknumber, rtrim(m.city), 'Tapsi', 'earning_based_commission_free',
    coalesce(rtrim(m.tapsi_gotmessage_text_incentive) = 'Yes' AND m.active_joint = 1, false), rtrim(m.tapsi_incentive_participation) = 'Yes', w.tapsi_incentive_type__earning_based_commission_free = 1
  FROM short_main m LEFT JOIN wide_main w ON m.recordID = w.recordID WHERE m.city IS NOT NULL
  UNION ALL SELECT m.yearweek, m.weeknumber, rtrim(m.city), 'Tapsi', 'commission_free_on_some_trips',
    coalesce(rtrim(m.tapsi_gotmessage_text_incentive) = 'Yes' AND m.active_joint = 1, false), rtrim(m.tapsi_incentive_participation) = 'Yes', w.tapsi_incentive_type__commission_free_on_some_trips = 1
  FROM short_main m LEFT JOIN wide_main w ON m.recordID = w.recordID WHERE m.city IS NOT NULL
)
SELECT yearweek, weeknumber, city, platform, incentive_type, count(*) FILTER (WHERE msg) AS n_msg,
  count(*) FILTER (WHERE msg AND has) AS n_type, count(*) FILTER (WHERE msg AND has AND part) AS n_part,
  100.0::DOUBLE * count(*) FILTER (WHERE msg AND has) / nullif(count(*) FILTER (WHERE msg), 0) AS type_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE msg AND has AND part) / nullif(count(*) FILTER (WHERE msg AND has), 0) AS part_pct
FROM u GROUP BY ALL
