-- Per-city change of the gated mean fare ratings from the previous week present in the city-week view.
WITH v AS ({{satisfaction_by_city_week}}),
u AS (SELECT city, yearweek, 'snapp_fare_avg' AS metric, CASE WHEN n >= 30 THEN snapp_fare_avg END AS value FROM v
      UNION ALL SELECT city, yearweek, 'tapsi_fare_avg', CASE WHEN n >= 30 THEN tapsi_fare_avg END FROM v),
wk AS (SELECT yearweek, lag(yearweek) OVER (ORDER BY yearweek) AS pw FROM (SELECT DISTINCT yearweek FROM u WHERE yearweek IS NOT NULL))
SELECT u.city, u.metric, u.yearweek, u.value AS cur, p.value AS prev, u.value - p.value AS delta
FROM u LEFT JOIN wk ON u.yearweek = wk.yearweek LEFT JOIN u p ON p.city = u.city AND p.metric = u.metric AND p.yearweek = wk.pw
