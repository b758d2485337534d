-- Weekly rating means and rides per present city; gate of 10 rows.
SELECT rtrim(city) AS city, m.yearweek, count(*) AS n,
  avg(snapp_fare_satisfaction) AS snapp_fare_avg, avg(snapp_req_count_satisfaction) AS snapp_req_avg,
  avg(snapp_income_satisfaction) AS snapp_income_avg, avg(snapp_overall_satisfaction_snapp) AS snapp_overall_avg,
  avg(tapsi_fare_satisfaction) AS tapsi_fare_avg, avg(tapsi_overall_satisfaction_tapsi) AS tapsi_overall_avg,
  avg(snapp_ride) AS snapp_ride_avg, avg(tapsi_ride) AS tapsi_ride_avg,
  100.0::DOUBLE * avg(active_joint) AS joint_driver_pct
FROM short_main m LEFT JOIN short_rare r ON m.recordID = r.recordID
WHERE rtrim(city) <> '' AND m.yearweek IS NOT NULL
GROUP BY rtrim(city), m.yearweek HAVING count(*) >= 10
