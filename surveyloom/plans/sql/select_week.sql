-- Rows of the weekly city overview for the latest week of the whole view.
WITH v AS ({{cities_overview}})
SELECT yearweek, weeknumber, city, E_n, F_n, joint_pct FROM v WHERE yearweek = (SELECT max(yearweek) FROM v)
