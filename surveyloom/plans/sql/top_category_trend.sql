-- Weekly rows of the five last-trip navigation apps with the largest all-time count.
WITH v AS (SELECT * FROM {{navigation_by_week}}),
k AS (SELECT app FROM v GROUP BY app ORDER BY sum(n) DESC, app ASC LIMIT 5)
SELECT v.* FROM v WHERE app IN (SELECT app FROM k)
