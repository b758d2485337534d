-- Participants in an incentive against drivers who were offered it and didn't take part, overall and within week, city and cooperation type.
WITH offered AS (
  SELECT 'Snapp' AS platform, yearweek, rtrim(city, ' ') AS city, rtrim(cooperation_type, ' ') AS kind, rtrim(snapp_incentive_participation, ' ') = 'Yes' AS joined,
    [snapp_ride, snapp_fare_satisfaction, snapp_req_count_satisfaction, snapp_income_satisfaction, snapp_overall_incentive_satisfaction]::DOUBLE[] AS v
  FROM short_main WHERE rtrim(snapp_gotmessage_text_incentive, ' ') = 'Yes' AND rtrim(snapp_incentive_participation, ' ') <> ''
  UNION ALL
  SELECT 'Tapsi', yearweek, rtrim(city, ' '), rtrim(cooperation_type, ' '), rtrim(tapsi_incentive_participation, ' ') = 'Yes',
    [tapsi_ride, tapsi_fare_satisfaction, tapsi_req_count_satisfaction, tapsi_income_satisfaction, tapsi_overall_incentive_satisfaction]::DOUBLE[]
  FROM short_main WHERE active_joint = 1 AND rtrim(tapsi_gotmessage_text_incentive, ' ') = 'Yes' AND rtrim(tapsi_incentive_participation, ' ') <> ''),
names AS (SELECT unnest(range(1, 6)) AS i, unnest(['ride', 'fare', 'req_count', 'income', 'overall_incentive']) AS outcome),
sides AS (SELECT platform, i, outcome FROM names, (VALUES ('Snapp'), ('Tapsi')) p(platform)),
r AS (SELECT platform, outcome, yearweek, city, kind, joined, v[i] AS x FROM offered, names WHERE v[i] IS NOT NULL AND NOT isnan(v[i])),
g AS (SELECT platform, outcome, yearweek, city, kind, count(*) FILTER (joined) AS n, avg(x) FILTER (joined) - avg(x) FILTER (NOT joined) AS diff FROM r GROUP BY ALL)
SELECT s.platform, s.outcome, (SELECT count(*) FROM r WHERE r.platform = s.platform AND r.outcome = s.outcome AND joined) AS participants,
  (SELECT count(*) FROM r WHERE r.platform = s.platform AND r.outcome = s.outcome AND NOT joined) AS others,
  (SELECT avg(x) FILTER (joined) - avg(x) FILTER (NOT joined) FROM r WHERE r.platform = s.platform AND r.outcome = s.outcome) AS plain_diff,
  (SELECT coalesce(sum(n), 0) FROM g WHERE g.platform = s.platform AND g.outcome = s.outcome AND diff IS NOT NULL) AS matched,
  (SELECT sum(n * diff) / sum(n) FROM g WHERE g.platform = s.platform AND g.outcome = s.outcome AND diff IS NOT NULL) AS matched_diff
FROM sides s
