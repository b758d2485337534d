-- Weekly rating, ride and incentive means with home-minus-competitor gaps; gate of 100 rows.
SELECT * , snapp_fare_sat_avg - tapsi_fare_sat_avg AS fare_sat_gap,
  snapp_income_sat_avg - tapsi_income_sat_avg AS income_sat_gap,
  snapp_req_sat_avg - tapsi_req_sat_avg AS req_sat_gap
FROM (
  SELECT m.yearweek, count(*) AS response_count,
    avg(snapp_fare_satisfaction) AS snapp_fare_sat_avg, avg(snapp_req_count_satisfaction) AS snapp_req_sat_avg,
    avg(snapp_income_satisfaction) AS snapp_income_sat_avg, avg(snapp_overall_satisfaction_snapp) AS snapp_overall_sat_avg,
    avg(tapsi_fare_satisfaction) AS tapsi_fare_sat_avg, avg(tapsi_req_count_satisfaction) AS tapsi_req_sat_avg,
    avg(tapsi_income_satisfaction) AS tapsi_income_sat_avg, avg(tapsi_overall_satisfaction_tapsi) AS tapsi_overall_sat_avg,
    avg(snapp_ride) AS snapp_ride_avg, avg(tapsi_ride) AS tapsi_ride_avg,
    100.0::DOUBLE * avg(active_joint) AS joint_driver_pct,
    avg(snapp_incentive) AS snapp_incentive_avg, avg(tapsi_incentive) AS tapsi_incentive_avg,
    100.0::DOUBLE * count(*) FILTER (WHERE rtrim(cooperation_type) = 'Full-Time') / count(*) AS fulltime_pct
  FROM short_main m LEFT JOIN short_rare r ON m.recordID = r.recordID
  WHERE m.yearweek IS NOT NULL
  GROUP BY m.yearweek HAVING count(*) >= 100
)
