-- One row of headline figures over main rows paired with rare rows.
SELECT count(*) AS responses, count(DISTINCT m.yearweek) AS weeks,
  count(DISTINCT CASE WHEN rtrim(city) <> '' THEN rtrim(city) END) AS cities,
  100.0::DOUBLE * avg(active_joint) AS joint_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE rtrim(cooperation_type) = 'Full-Time') / count(*) AS fulltime_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE rtrim(gender) = 'Male') / nullif(count(*) FILTER (WHERE rtrim(gender) <> ''), 0) AS male_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE rtrim(age_group) = '18_to_35') / nullif(count(*) FILTER (WHERE rtrim(age_group) <> ''), 0) AS young_pct,
  avg(snapp_fare_satisfaction) AS snapp_fare_avg, avg(snapp_income_satisfaction) AS snapp_income_avg,
  avg(snapp_req_count_satisfaction) AS snapp_req_avg, avg(snapp_CS_satisfaction_overall) AS snapp_cs_avg,
  100.0::DOUBLE * count(*) FILTER (WHERE snapp_recommend >= 9) / nullif(count(snapp_recommend), 0)
    - 100.0::DOUBLE * count(*) FILTER (WHERE snapp_recommend <= 6) / nullif(count(snapp_recommend), 0) AS snapp_nps,
  avg(snapp_incentive) / 1000000.0::DOUBLE AS snapp_incentive_m, avg(snapp_ride) AS snapp_ride_avg,
  avg(tapsi_fare_satisfaction) AS tapsi_fare_avg, avg(tapsi_income_satisfaction) AS tapsi_income_avg,
  avg(tapsi_req_count_satisfaction) AS tapsi_req_avg, avg(tapsi_CS_satisfaction_overall) AS tapsi_cs_avg,
  100.0::DOUBLE * count(*) FILTER (WHERE tapsidriver_tapsi_recommend >= 9) / nullif(count(tapsidriver_tapsi_recommend), 0)
    - 100.0::DOUBLE * count(*) FILTER (WHERE tapsidriver_tapsi_recommend <= 6) / nullif(count(tapsidriver_tapsi_recommend), 0) AS tapsi_nps,
  avg(tapsi_incentive) / 1000000.0::DOUBLE AS tapsi_incentive_m, avg(tapsi_ride) AS tapsi_ride_avg
FROM short_main m LEFT JOIN short_rare r ON m.recordID = r.recordID
