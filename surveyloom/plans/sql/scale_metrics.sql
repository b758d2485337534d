-- Position of each city's overview metric within the latest week's range; joint and tenure-holder shares share a range.
WITH v AS ({{cities_overview}}), w AS (SELECT * FROM v WHERE yearweek = (SELECT max(yearweek) FROM v)),
u AS (SELECT weeknumber, city, 'joint_pct' AS metric, 'a' AS g, joint_pct AS value FROM w
      UNION ALL SELECT weeknumber, city, 'g_pct', 'a', g_pct FROM w
      UNION ALL SELECT weeknumber, city, 'snapp_loc_all', 'b', snapp_loc_all FROM w),
r AS (SELECT *, min(value) OVER (PARTITION BY g) AS lo, max(value) OVER (PARTITION BY g) AS hi FROM u)
SELECT weeknumber, city, metric, value, CASE WHEN value IS NOT NULL AND hi <> lo THEN (value - lo) / (hi - lo) END AS pos FROM r
