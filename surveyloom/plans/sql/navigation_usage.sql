-- Navigation app answers per question context.
WITH b AS (
  SELECT m.snapp_last_trip_navigation, m.tapsi_navigation_type
  FROM short_main m LEFT JOIN short_rare r ON m.recordID = r.recordID
), u AS (
  SELECT 'snapp_last_trip' AS context, rtrim(snapp_last_trip_navigation) AS app FROM b
  UNION ALL SELECT 'tapsi_default', rtrim(tapsi_navigation_type) FROM b
)
SELECT context, app, count(*) AS n FROM u WHERE app <> '' GROUP BY ALL
