-- Joint drivers messaged by both platforms or exactly one (other side answered), and mean free rides.
WITH r AS (
  SELECT yearweek, weeknumber, rtrim(city) AS city, active_joint = 1 AS j,
    rtrim(snapp_gotmessage_text_incentive) AS s, rtrim(tapsi_gotmessage_text_incentive) AS t, snapp_commfree, tapsi_commfree
  FROM short_main WHERE city IS NOT NULL
)
SELECT yearweek, weeknumber, city, count(*) FILTER (WHERE j) AS n_joint,
  100.0::DOUBLE * count(*) FILTER (WHERE j AND s = 'Yes' AND t = 'Yes') / nullif(count(*) FILTER (WHERE j), 0) AS both_pct,
  100.0::DOUBLE * count(*) FILTER (WHERE j AND ((s = 'Yes' AND t <> '' AND t <> 'Yes') OR (t = 'Yes' AND s <> '' AND s <> 'Yes')))
    / nullif(count(*) FILTER (WHERE j), 0) AS one_pct,
  avg(snapp_commfree) FILTER (WHERE snapp_commfree > 0) AS snapp_cf_avg,
  avg(tapsi_commfree) FILTER (WHERE j AND tapsi_commfree > 0) AS tapsi_cf_avg
FROM r GROUP BY ALL
