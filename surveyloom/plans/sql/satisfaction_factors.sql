-- The least-squares model of overall satisfaction, by taking the other predictors out of each predictor in turn.
WITH b AS (SELECT m.*, r.tapsi_overall_satisfaction_tapsi FROM short_main m LEFT JOIN short_rare r USING (recordID)),
p AS (SELECT 'Snapp' AS platform, snapp_overall_satisfaction_snapp::DOUBLE AS y,
    [snapp_fare_satisfaction, snapp_req_count_satisfaction, snapp_income_satisfaction, snapp_overall_incentive_satisfaction]::DOUBLE[] AS x FROM b
  UNION ALL SELECT 'Tapsi', tapsi_overall_satisfaction_tapsi::DOUBLE,
    [tapsi_fare_satisfaction, tapsi_req_count_satisfaction, tapsi_income_satisfaction, tapsi_overall_incentive_satisfaction]::DOUBLE[] FROM b WHERE active_joint = 1),
q AS (SELECT * FROM p WHERE y IS NOT NULL AND len(list_filter(x, lambda v: v IS NOT NULL)) = 4),
turns AS (SELECT unnest(range(1, 5)) AS k, unnest(['fare', 'req_count', 'income', 'overall_incentive']) AS predictor),
v0 AS (SELECT platform, predictor, y, x[k] AS target, x[k % 4 + 1] AS a, x[(k + 1) % 4 + 1] AS b, x[(k + 2) % 4 + 1] AS c FROM q, turns),
v1 AS (SELECT platform, predictor, y, target - regr_slope(target, a) OVER w * a AS target, b - regr_slope(b, a) OVER w * a AS b, c - regr_slope(c, a) OVER w * a AS c,
    target AS raw FROM v0 WINDOW w AS (PARTITION BY platform, predictor)),
v2 AS (SELECT platform, predictor, y, raw, target - regr_slope(target, b) OVER w * b AS target, c - regr_slope(c, b) OVER w * b AS c FROM v1 WINDOW w AS (PARTITION BY platform, predictor)),
v3 AS (SELECT platform, predictor, y, raw, target - regr_slope(target, c) OVER w * c AS target FROM v2 WINDOW w AS (PARTITION BY platform, predictor)),
f AS (SELECT platform, predictor, count(*) AS n, regr_slope(y, target) AS coefficient, stddev_pop(raw) AS sx, stddev_pop(y) AS sy, covar_pop(raw, y) AS cxy FROM v3 GROUP BY ALL)
SELECT s.platform, t.predictor, coalesce(n, 0) AS n, coefficient, coefficient * sx / sy AS std_coefficient,
  sum(coefficient * cxy / (sy * sy)) OVER (PARTITION BY s.platform) AS r2
FROM turns t CROSS JOIN (VALUES ('Snapp'), ('Tapsi')) s(platform) LEFT JOIN f ON f.platform = s.platform AND f.predictor = t.predictor
