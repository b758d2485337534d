-- One row per rating with a week and a city: the home platform's from everyone, the competitor's from joint drivers.
SELECT yearweek, rtrim(city, ' ') AS city, CASE WHEN starts_with(source, 'snapp') THEN 'Snapp' ELSE 'Tapsi' END AS platform,
  regexp_extract(source, '^[a-z]+_(.*)_satisfaction$', 1) AS metric, rating
FROM (UNPIVOT short_main ON snapp_fare_satisfaction, snapp_req_count_satisfaction, snapp_income_satisfaction, snapp_overall_incentive_satisfaction,
    tapsi_fare_satisfaction, tapsi_req_count_satisfaction, tapsi_income_satisfaction, tapsi_overall_incentive_satisfaction INTO NAME source VALUE rating)
WHERE yearweek IS NOT NULL AND city IS NOT NULL AND (starts_with(source, 'snapp') OR active_joint = 1)
