-- Satisfaction cells per week, segment and city or pooled Total, blank under 30 drivers, with their place on the colour scale.
WITH r AS (
  SELECT yearweek, rtrim(city) AS city, false AS is_total, rtrim(cooperation_type) AS coop,
    rtrim(snapp_incentive_participation) = 'Yes' AS sp, rtrim(snapp_gotmessage_text_incentive) = 'Yes' AS sm, snapp_overall_incentive_satisfaction AS si,
    snapp_fare_satisfaction AS sf, snapp_req_count_satisfaction AS sq, snapp_income_satisfaction AS sn,
    rtrim(tapsi_incentive_participation) = 'Yes' AS tp, rtrim(tapsi_gotmessage_text_incentive) = 'Yes' AS tm, tapsi_overall_incentive_satisfaction AS ti,
    tapsi_fare_satisfaction AS tf, tapsi_req_count_satisfaction AS tq, tapsi_income_satisfaction AS tn,
    active_joint = 1 AS j
  FROM short_main WHERE city IS NOT NULL AND yearweek IS NOT NULL
), c AS (SELECT * FROM r UNION ALL SELECT yearweek, 'Total', true, coop, sp, sm, si, sf, sq, sn, tp, tm, ti, tf, tq, tn, j FROM r),
u AS (SELECT *, coop AS segment, false AS pooled FROM c UNION ALL SELECT *, 'All Drivers', true FROM c),
s AS (
  SELECT yearweek, segment, city, is_total, pooled, count(*) AS n, count(*) FILTER (WHERE j) AS n_joint,
    100.0::DOUBLE * count(*) FILTER (WHERE sp) / nullif(count(*) , 0) AS snapp_all_part_pct,
    100.0::DOUBLE * count(*) FILTER (WHERE sp AND sm) / nullif(count(*) FILTER (WHERE sm), 0) AS snapp_all_part_msg_pct,
    avg(si)  AS snapp_all_incentive_avg,
    avg(sf)  AS snapp_all_fare_avg,
    avg(sq)  AS snapp_all_req_avg,
    avg(sn)  AS snapp_all_income_avg,
    100.0::DOUBLE * count(*) FILTER (WHERE sp AND j) / nullif(count(*) FILTER (WHERE j), 0) AS snapp_joint_part_pct,
    100.0::DOUBLE * count(*) FILTER (WHERE sp AND sm AND j) / nullif(count(*) FILTER (WHERE sm AND j), 0) AS snapp_joint_part_msg_pct,
    avg(si) FILTER (WHERE j) AS snapp_joint_incentive_avg,
    avg(sf) FILTER (WHERE j) AS snapp_joint_fare_avg,
    avg(sq) FILTER (WHERE j) AS snapp_joint_req_avg,
    avg(sn) FILTER (WHERE j) AS snapp_joint_income_avg,
    100.0::DOUBLE * count(*) FILTER (WHERE tp AND j) / nullif(count(*) FILTER (WHERE j), 0) AS tapsi_joint_part_pct,
    100.0::DOUBLE * count(*) FILTER (WHERE tp AND tm AND j) / nullif(count(*) FILTER (WHERE tm AND j), 0) AS tapsi_joint_part_msg_pct,
    avg(ti) FILTER (WHERE j) AS tapsi_joint_incentive_avg,
    avg(tf) FILTER (WHERE j) AS tapsi_joint_fare_avg,
    avg(tq) FILTER (WHERE j) AS tapsi_joint_req_avg,
    avg(tn) FILTER (WHERE j) AS tapsi_joint_income_avg
  FROM u GROUP BY yearweek, segment, city, is_total, pooled
), m AS (
  SELECT yearweek, segment, city, is_total, 'snapp_all_part_pct' AS metric, CASE WHEN n >= 30 THEN snapp_all_part_pct END AS value FROM s
  UNION ALL SELECT yearweek, segment, city, is_total, 'snapp_all_part_msg_pct', CASE WHEN n >= 30 THEN snapp_all_part_msg_pct END FROM s
  UNION ALL SELECT yearweek, segment, city, is_total, 'snapp_all_incentive_avg', CASE WHEN n >= 30 THEN snapp_all_incentive_avg END FROM s
  UNION ALL SELECT yearweek, segment, city, is_total, 'snapp_all_fare_avg', CASE WHEN n >= 30 THEN snapp_all_fare_avg END FROM s
  UNION ALL SELECT yearweek, segment, city, is_total, 'snapp_all_req_avg', CASE WHEN n >= 30 THEN snapp_all_req_avg END FROM s
  UNION ALL SELECT yearweek, segment, city, is_total, 'snapp_all_income_avg', CASE WHEN n >= 30 THEN snapp_all_income_avg END FROM s
  UNION ALL SELECT yearweek, segment, city, is_total, 'snapp_joint_part_pct', CASE WHEN n_joint >= 30 THEN snapp_joint_part_pct END FROM s
  UNION ALL SELECT yearweek, segment, city, is_total, 'snapp_joint_part_msg_pct', CASE WHEN n_joint >= 30 THEN snapp_joint_part_msg_pct END FROM s
  UNION ALL SELECT yearweek, segment, city, is_total, 'snapp_joint_incentive_avg', CASE WHEN n_joint >= 30 THEN snapp_joint_incentive_avg END FROM s
  UNION ALL SELECT yearweek, segment, city, is_total, 'snapp_joint_fare_avg', CASE WHEN n_joint >= 30 THEN snapp_joint_fare_avg END FROM s
  UNION ALL SELECT yearweek, segment, city, is_total, 'snapp_joint_req_avg', CASE WHEN n_joint >= 30 THEN snapp_joint_req_avg END FROM s
  UNION ALL SELECT yearweek, segment, city, is_total, 'snapp_joint_income_avg', CASE WHEN n_joint >= 30 THEN snapp_joint_income_avg END FROM s
  UNION ALL SELECT yearweek, segment, city, is_total, 'tapsi_joint_part_pct', CASE WHEN n_joint >= 30 THEN tapsi_joint_part_pct END FROM s
  UNION ALL SELECT yearweek, segment, city, is_total, 'tapsi_joint_part_msg_pct', CASE WHEN n_joint >= 30 THEN tapsi_joint_part_msg_pct END FROM s
  UNION ALL SELECT yearweek, segment, city, is_total, 'tapsi_joint_incentive_avg', CASE WHEN n_joint >= 30 THEN tapsi_joint_incentive_avg END FROM s
  UNION ALL SELECT yearweek, segment, city, is_total, 'tapsi_joint_fare_avg', CASE WHEN n_joint >= 30 THEN tapsi_joint_fare_avg END FROM s
  UNION ALL SELECT yearweek, segment, city, is_total, 'tapsi_joint_req_avg', CASE WHEN n_joint >= 30 THEN tapsi_joint_req_avg END FROM s
  UNION ALL SELECT yearweek, segment, city, is_total, 'tapsi_joint_income_avg', CASE WHEN n_joint >= 30 THEN tapsi_joint_income_avg END FROM s
), g AS (
  SELECT *, min(CASE WHEN NOT is_total THEN value END) OVER (PARTITION BY yearweek, segment, metric) AS lo,
    max(CASE WHEN NOT is_total THEN value END) OVER (PARTITION BY yearweek, segment, metric) AS hi FROM m
)
SELECT yearweek, segment, city, is_total, metric, value,
  CASE WHEN is_total OR lo = hi THEN NULL WHEN metric LIKE '%avg' THEN (value - 1) / 4 ELSE (value - lo) / nullif(hi - lo, 0) END AS position
FROM g
