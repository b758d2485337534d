-- Joining-bonus awareness per platform and (week, city); competitor over joint drivers.
WITH r AS (SELECT *, rtrim(city) AS c FROM short_main WHERE city IS NOT NULL),
u AS (
  SELECT yearweek, weeknumber, c AS city, 'Snapp' AS platform, coalesce(rtrim(snapp_joining_bonus) <> '', false) AS ans,
    rtrim(snapp_joining_bonus) = 'Yes' AS yes FROM r
  UNION ALL SELECT yearweek, weeknumber, c, 'Tapsi', coalesce(active_joint = 1 AND rtrim(tapsi_joining_bonus) <> '', false),
    rtrim(tapsi_joining_bonus) = 'Yes' FROM r
)
SELECT yearweek, weeknumber, city, platform, count(*) FILTER (WHERE ans) AS answered, count(*) FILTER (WHERE ans AND yes) AS yes,
  100.0::DOUBLE * count(*) FILTER (WHERE ans AND yes) / nullif(count(*) FILTER (WHERE ans), 0) AS yes_pct
FROM u GROUP BY ALL
