-- Incentive participation and satisfaction by cooperation type per (week, city), plus an all-drivers row.
WITH r AS (
  SELECT yearweek, weeknumber, rtrim(city) AS city, rtrim(cooperation_type) AS coop, active_joint = 1 AS j,
    rtrim(snapp_incentive_participation) = 'Yes' AS sp, rtrim(snapp_gotmessage_text_incentive) = 'Yes' AS sm,
    rtrim(tapsi_incentive_participation) = 'Yes' AS tp, rtrim(tapsi_gotmessage_text_incentive) = 'Yes' AS tm,
    snapp_overall_incentive_satisfaction AS si, snapp_fare_satisfaction AS sf, snapp_req_count_satisfaction AS sq, snapp_income_satisfaction AS sn,
    tapsi_overall_incentive_satisfaction AS ti, tapsi_fare_satisfaction AS tf, tapsi_req_count_satisfaction AS tq, tapsi_income_satisfaction AS tn
  FROM short_main WHERE city IS NOT NULL
), u AS (
  SELECT *, coop AS segment, false AS total FROM r
  UNION ALL SELECT *, NULL, true FROM r
)
SELECT yearweek, weeknumber, city, CASE WHEN total THEN 'All Drivers' ELSE segment END AS segment,
  count(*) AS n, count(*) FILTER (WHERE j) AS n_joint,
  100.0::DOUBLE * count(*) FILTER (WHERE sp) / count(*) AS snapp_all_part_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE sp AND sm) / nullif(count(*) FILTER (WHERE sm), 0) AS snapp_all_part_msg_pct,
  avg(si) AS snapp_all_incentive_avg, avg(sf) AS snapp_all_fare_avg, avg(sq) AS snapp_all_req_avg, avg(sn) AS snapp_all_income_avg,
  100.0::DOUBLE * count(*) FILTER (WHERE sp AND j) / nullif(count(*) FILTER (WHERE j), 0) AS snapp_joint_part_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE sp AND j AND sm) / nullif(count(*) FILTER (WHERE j AND sm), 0) AS snapp_joint_part_msg_pct,
  avg(si) FILTER (WHERE j) AS snapp_joint_incentive_avg, avg(sf) FILTER (WHERE j) AS snapp_joint_fare_avg,
  avg(sq) FILTER (WHERE j) AS snapp_joint_req_avg, avg(sn) FILTER (WHERE j) AS snapp_joint_income_avg,
  100.0::DOUBLE * count(*) FILTER (WHERE tp AND j) / nullif(count(*) FILTER (WHERE j), 0) AS tapsi_joint_part_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE tp AND j AND tm) / nullif(count(*) FILTER (WHERE j AND tm), 0) AS tapsi_joint_part_msg_pct,
  avg(ti) FILTER (WHERE j) AS tapsi_joint_incentive_avg, avg(tf) FILTER (WHERE j) AS tapsi_joint_fare_avg,
  avg(tq) FILTER (WHERE j) AS tapsi_joint_req_avg, avg(tn) FILTER (WHERE j) AS tapsi_joint_income_avg
FROM u GROUP BY yearweek, weeknumber, city, total, segment
