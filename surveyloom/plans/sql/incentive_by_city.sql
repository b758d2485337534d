-- All-time incentive figures per present city; competitor over joint drivers; gate of 5 rows.
SELECT rtrim(city) AS city, count(*) AS n, CAST(sum(active_joint) AS BIGINT) AS joint_n,
  avg(snapp_incentive) AS snapp_incentive_avg, avg(snapp_overall_incentive_satisfaction) AS snapp_incentive_rating,
  100.0::DOUBLE * count(*) FILTER (WHERE rtrim(snapp_gotmessage_text_incentive) = 'Yes') / count(*) AS snapp_msg_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE rtrim(snapp_incentive_participation) = 'Yes') / count(*) AS snapp_part_pct,
  CASE WHEN sum(snapp_ride) > 0 THEN 100.0::DOUBLE * sum(snapp_commfree) / sum(snapp_ride) END AS snapp_commfree_pct,
  avg(tapsi_incentive) FILTER (WHERE active_joint = 1) AS tapsi_incentive_avg_joint,
  avg(tapsi_overall_incentive_satisfaction) FILTER (WHERE active_joint = 1) AS tapsi_incentive_rating_joint,
  avg(snapp_fare_satisfaction) AS snapp_fare_avg, avg(snapp_income_satisfaction) AS snapp_income_avg,
  avg(snapp_req_count_satisfaction) AS snapp_req_avg
FROM short_main m LEFT JOIN short_rare r ON m.recordID = r.recordID
WHERE rtrim(city) <> ''
GROUP BY rtrim(city) HAVING count(*) >= 5
