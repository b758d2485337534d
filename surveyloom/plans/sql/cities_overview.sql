-- Bases, joint share, tenure and messaging reach per (week, city).
SELECT yearweek, weeknumber, rtrim(city) AS city, count(*) AS E_n,
  count(*) FILTER (WHERE active_joint = 1) AS F_n, count(*) FILTER (WHERE tapsi_LOC > 0) AS G_n,
  100.0::DOUBLE * count(*) FILTER (WHERE active_joint = 1) / count(*) AS joint_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE tapsi_LOC > 0) / count(*) AS g_pct,
  avg(snapp_LOC) AS snapp_loc_all, avg(snapp_LOC) FILTER (WHERE active_joint = 1) AS snapp_loc_joint,
  100.0::DOUBLE * count(*) FILTER (WHERE rtrim(snapp_gotmessage_text_incentive) = 'Yes') / count(*) AS snapp_msg_all,
  100.0::DOUBLE * count(*) FILTER (WHERE rtrim(snapp_gotmessage_text_incentive) = 'Yes' AND active_joint = 1)
    / nullif(count(*) FILTER (WHERE active_joint = 1), 0) AS snapp_msg_joint,
  avg(tapsi_LOC) FILTER (WHERE active_joint = 1) AS tapsi_loc_joint, avg(tapsi_LOC) FILTER (WHERE tapsi_LOC > 0) AS tapsi_loc_g,
  100.0::DOUBLE * count(*) FILTER (WHERE rtrim(tapsi_gotmessage_text_incentive) = 'Yes' AND active_joint = 1)
    / nullif(count(*) FILTER (WHERE active_joint = 1), 0) AS tapsi_msg_joint,
  100.0::DOUBLE * count(*) FILTER (WHERE rtrim(tapsi_gotmessage_text_incentive) = 'Yes' AND tapsi_LOC > 0)
    / nullif(count(*) FILTER (WHERE tapsi_LOC > 0), 0) AS tapsi_msg_g
FROM short_main WHERE city IS NOT NULL
GROUP BY yearweek, weeknumber, rtrim(city)
