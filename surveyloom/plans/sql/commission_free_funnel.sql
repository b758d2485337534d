-- Commission-free funnel per platform and (week, city): message, offer category, participation.
WITH r AS (
  SELECT m.yearweek, m.weeknumber, rtrim(m.city) AS city, m.active_joint,
    rtrim(m.snapp_gotmessage_text_incentive) = 'Yes' AS s_msg, rtrim(m.snapp_incentive_participation) = 'Yes' AS s_part,
    rtrim(m.tapsi_gotmessage_text_incentive) = 'Yes' AS t_msg, rtrim(m.tapsi_incentive_participation) = 'Yes' AS t_part,
    greatest(coalesce(w.snapp_incentive_type__pay_after_ride,0), coalesce(w.snapp_incentive_type__pay_after_income,0), coalesce(w.snapp_incentive_type__income_guarantee,0)) = 1 AS s_money,
    greatest(coalesce(w.snapp_incentive_type__ride_based_commission_free,0), coalesce(w.snapp_incentive_type__earning_based_commission_free,0)) = 1 AS s_free,
    greatest(coalesce(w.tapsi_incentive_type__pay_after_ride,0), coalesce(w.tapsi_incentive_type__pay_after_income,0), coalesce(w.tapsi_incentive_type__income_guarantee,0)) = 1 AS t_money,
    greatest(coalesce(w.tapsi_incentive_type__ride_based_commission_free,0), coalesce(w.tapsi_incentive_type__earning_based_commission_free,0)) = 1 AS t_free
  FROM short_main m LEFT JOIN wide_main w ON m.recordID = w.recordID
  WHERE m.city IS NOT NULL
), u AS (
  SELECT yearweek, weeknumber, city, 'Snapp' AS platform, true AS b, coalesce(s_msg, false) AS msg, coalesce(s_part, false) AS part,
    CASE WHEN s_money AND s_free THEN 'Money & Free-commission' WHEN s_free THEN 'Free-Commission' WHEN s_money THEN 'Money' END AS cat FROM r
  UNION ALL
  SELECT yearweek, weeknumber, city, 'Tapsi', coalesce(active_joint = 1, false), coalesce(t_msg, false), coalesce(t_part, false),
    CASE WHEN t_money AND t_free THEN 'Money & Free-commission' WHEN t_free THEN 'Free-Commission' WHEN t_money THEN 'Money' END FROM r
)
SELECT yearweek, weeknumber, city, platform,
  count(*) FILTER (WHERE b) AS n, count(*) FILTER (WHERE b AND msg) AS n_msg,
  100.0::DOUBLE * count(*) FILTER (WHERE b AND msg) / nullif(count(*) FILTER (WHERE b), 0) AS got_msg_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE b AND msg AND cat IN ('Free-Commission', 'Money & Free-commission')) / nullif(count(*) FILTER (WHERE b AND msg), 0) AS free_msg_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE b AND msg AND part AND cat = 'Free-Commission') / nullif(count(*) FILTER (WHERE b AND msg AND cat = 'Free-Commission'), 0) AS part_free_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE b AND msg AND part AND cat = 'Money & Free-commission') / nullif(count(*) FILTER (WHERE b AND msg AND cat = 'Money & Free-commission'), 0) AS part_money_free_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE b AND msg AND part AND cat = 'Money') / nullif(count(*) FILTER (WHERE b AND msg AND cat = 'Money'), 0) AS part_money_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE b AND msg AND part AND cat IS NOT NULL) / nullif(count(*) FILTER (WHERE b AND msg), 0) AS participated_pct
FROM u GROUP BY yearweek, weeknumber, city, platform
