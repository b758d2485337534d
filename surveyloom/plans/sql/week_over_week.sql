-- Change of the magical-window awareness per city from the previous week present anywhere in the view.
WITH v AS (
  SELECT city, yearweek, 100.0::DOUBLE * sum(n_yes) / nullif(sum(n), 0) AS value, sum(n) AS base
  FROM {{lucky_wheel}} GROUP BY city, yearweek
), wk AS (
  SELECT yearweek, lag(yearweek) OVER (ORDER BY yearweek) AS pw
  FROM (SELECT DISTINCT yearweek FROM v WHERE yearweek IS NOT NULL)
), j AS (
  SELECT v.city, v.yearweek, CASE WHEN v.base >= 30 THEN v.value END AS cur, p.value AS prev
  FROM v LEFT JOIN wk ON v.yearweek = wk.yearweek LEFT JOIN v p ON p.city = v.city AND p.yearweek = wk.pw
)
SELECT *, CASE WHEN cur IS NULL AND prev IS NULL THEN NULL ELSE coalesce(cur, 0) - coalesce(prev, 0) END AS delta FROM j
