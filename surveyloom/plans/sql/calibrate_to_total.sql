-- Funnel costs of the latest week scaled so each platform's costs add up to its known total.
WITH c AS (SELECT * FROM {{funnel_cost}}),
wk AS (SELECT max(yearweek) AS w FROM {{parts/cf_funnel_week_city}}),
a AS (SELECT DISTINCT platform, total_cost FROM cost_actuals WHERE yearweek = (SELECT w FROM wk)),
e AS (SELECT platform, sum(cost) AS est FROM c GROUP BY platform)
SELECT c.city, c.platform, c.cost,
  CASE WHEN c.cost IS NOT NULL AND e.est <> 0 THEN c.cost * a.total_cost / e.est END AS calibrated
FROM c LEFT JOIN e ON c.platform = e.platform LEFT JOIN a ON c.platform = a.platform
