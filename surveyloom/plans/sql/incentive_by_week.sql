-- Weekly incentive figures; gate of 100 rows. Competitor messaging divides by the joint count.
SELECT m.yearweek, count(*) AS n,
  avg(snapp_incentive) AS snapp_incentive_avg, avg(snapp_incentive) / 1000000.0::DOUBLE AS snapp_incentive_m,
  avg(tapsi_incentive) AS tapsi_incentive_avg,
  avg(snapp_overall_incentive_satisfaction) AS snapp_incentive_rating,
  avg(tapsi_overall_incentive_satisfaction) AS tapsi_incentive_rating,
  100.0::DOUBLE * count(*) FILTER (WHERE rtrim(snapp_gotmessage_text_incentive) = 'Yes') / count(*) AS snapp_msg_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE rtrim(tapsi_gotmessage_text_incentive) = 'Yes') / nullif(sum(active_joint), 0) AS tapsi_msg_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE rtrim(snapp_incentive_participation) = 'Yes') / count(*) AS snapp_part_pct,
  sum(snapp_commfree) AS snapp_commfree_sum, sum(snapp_ride) AS snapp_ride_sum,
  CASE WHEN sum(snapp_ride) > 0 THEN 100.0::DOUBLE * sum(snapp_commfree) / sum(snapp_ride) END AS commfree_ride_pct,
  avg(wheel) AS wheel_avg
FROM short_main m LEFT JOIN short_rare r ON m.recordID = r.recordID
WHERE m.yearweek IS NOT NULL
GROUP BY m.yearweek HAVING count(*) >= 100
