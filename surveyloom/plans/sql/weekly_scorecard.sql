-- Weekly headline figures of the satisfaction, NPS and incentive views aligned on the same weeks.
SELECT s.yearweek, s.response_count, s.snapp_overall_sat_avg, s.joint_driver_pct, n.snapp_nps, n.tapsi_nps,
  i.snapp_msg_pct, i.commfree_ride_pct
FROM {{weekly_satisfaction}} s JOIN {{weekly_nps}} n ON s.yearweek = n.yearweek JOIN {{incentive_by_week}} i ON s.yearweek = i.yearweek
