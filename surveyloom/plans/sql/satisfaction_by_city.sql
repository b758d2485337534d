-- All-time profile per present city; gate of 20 rows.
SELECT rtrim(city) AS city, count(*) AS n,
  avg(snapp_fare_satisfaction) AS snapp_fare_avg, avg(snapp_req_count_satisfaction) AS snapp_req_avg,
  avg(snapp_income_satisfaction) AS snapp_income_avg, avg(snapp_overall_satisfaction_snapp) AS snapp_overall_avg,
  avg(tapsi_fare_satisfaction) AS tapsi_fare_avg, avg(tapsi_req_count_satisfaction) AS tapsi_req_avg,
  avg(tapsi_income_satisfaction) AS tapsi_income_avg, avg(tapsi_overall_satisfaction_tapsi) AS tapsi_overall_avg,
  100.0::DOUBLE * count(*) FILTER (WHERE snapp_recommend >= 9) / nullif(count(snapp_recommend), 0)
    - 100.0::DOUBLE * count(*) FILTER (WHERE snapp_recommend <= 6) / nullif(count(snapp_recommend), 0) AS snapp_nps,
  100.0::DOUBLE * count(*) FILTER (WHERE tapsidriver_tapsi_recommend >= 9) / nullif(count(tapsidriver_tapsi_recommend), 0)
    - 100.0::DOUBLE * count(*) FILTER (WHERE tapsidriver_tapsi_recommend <= 6) / nullif(count(tapsidriver_tapsi_recommend), 0) AS tapsi_nps,
  avg(snapp_ride) AS snapp_ride_avg, avg(tapsi_ride) AS tapsi_ride_avg,
  avg(snapp_LOC) AS snapp_loc_avg, avg(tapsi_LOC) AS tapsi_loc_avg,
  100.0::DOUBLE * avg(active_joint) AS joint_driver_pct, avg(snapp_incentive) AS snapp_incentive_avg,
  100.0::DOUBLE * count(*) FILTER (WHERE rtrim(snapp_gotmessage_text_incentive) = 'Yes') / count(*) AS got_msg_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE rtrim(cooperation_type) = 'Full-Time') / count(*) AS fulltime_pct
FROM short_main m LEFT JOIN short_rare r ON m.recordID = r.recordID
WHERE rtrim(city) <> ''
GROUP BY rtrim(city) HAVING count(*) >= 20
