-- Per recommendation metric, its weekly mean in the latest week where it has a value.
WITH w AS (
  SELECT m.yearweek, avg(r.snapp_recommend) AS s, avg(r.tapsidriver_tapsi_recommend) AS t
  FROM short_main m LEFT JOIN short_rare r ON m.recordID = r.recordID WHERE m.yearweek IS NOT NULL GROUP BY m.yearweek
)
SELECT 'snapp_recommend' AS metric, (SELECT max(yearweek) FROM w WHERE s IS NOT NULL) AS yearweek,
  (SELECT s FROM w WHERE yearweek = (SELECT max(yearweek) FROM w WHERE s IS NOT NULL)) AS value
UNION ALL
SELECT 'tapsi_recommend', (SELECT max(yearweek) FROM w WHERE t IS NOT NULL),
  (SELECT t FROM w WHERE yearweek = (SELECT max(yearweek) FROM w WHERE t IS NOT NULL))
