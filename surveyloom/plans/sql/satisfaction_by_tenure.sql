-- Home satisfaction by time on the home platform; gate of 50 rows.
SELECT rtrim(snapp_age) AS snapp_age, count(*) AS n,
  avg(snapp_fare_satisfaction) AS snapp_fare_avg, avg(snapp_req_count_satisfaction) AS snapp_req_avg,
  avg(snapp_income_satisfaction) AS snapp_income_avg, avg(snapp_overall_satisfaction_snapp) AS snapp_overall_avg,
  avg(snapp_recommend) AS snapp_recommend_avg, avg(snapp_ride) AS snapp_ride_avg, avg(snapp_LOC) AS snapp_loc_avg
FROM short_main m LEFT JOIN short_rare r ON m.recordID = r.recordID
WHERE rtrim(snapp_age) <> ''
GROUP BY rtrim(snapp_age) HAVING count(*) >= 50
