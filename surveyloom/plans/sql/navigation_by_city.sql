-- Share of each navigation app among drivers who answered, per platform and (week, city).
WITH r AS (SELECT *, rtrim(city) AS c FROM short_main WHERE city IS NOT NULL),
u AS (
  SELECT yearweek, weeknumber, c AS city, 'Snapp' AS platform, coalesce(rtrim(snapp_last_trip_navigation) <> '', false) AS ans,
    rtrim(snapp_last_trip_navigation) AS app FROM r
  UNION ALL SELECT yearweek, weeknumber, c, 'Tapsi', coalesce(active_joint = 1 AND rtrim(tapsi_navigation_type) <> '', false),
    rtrim(tapsi_navigation_type) FROM r
), a AS (
  SELECT yearweek, weeknumber, city, platform, count(*) FILTER (WHERE ans) AS n,
    count(*) FILTER (WHERE ans AND app = 'Neshan') AS c1, count(*) FILTER (WHERE ans AND app = 'Balad') AS c2,
    count(*) FILTER (WHERE ans AND app = 'No Navigation App') AS c3, count(*) FILTER (WHERE ans AND app = 'Google Map') AS c4,
    count(*) FILTER (WHERE ans AND app = 'Waze') AS c5, count(*) FILTER (WHERE ans AND app = 'In-App Navigation') AS c6
  FROM u GROUP BY ALL
)
SELECT yearweek, weeknumber, city, platform, n,
  100.0::DOUBLE * c1 / nullif(n, 0) AS neshan_pct, 100.0::DOUBLE * c2 / nullif(n, 0) AS balad_pct,
  100.0::DOUBLE * c3 / nullif(n, 0) AS none_pct,
  CASE WHEN platform = 'Snapp' THEN 100.0::DOUBLE * c4 / nullif(n, 0) END AS googlemap_pct,
  CASE WHEN platform = 'Snapp' THEN 100.0::DOUBLE * c5 / nullif(n, 0) END AS waze_pct,
  CASE WHEN platform = 'Tapsi' THEN 100.0::DOUBLE * c6 / nullif(n, 0) END AS inapp_pct,
  100.0::DOUBLE * (n - c1 - c2 - c3 - CASE WHEN platform = 'Snapp' THEN c4 + c5 ELSE c6 END) / nullif(n, 0) AS other_pct
FROM a
