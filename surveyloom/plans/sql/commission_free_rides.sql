-- Commission-free ride volumes and shares per platform and (week, city).
WITH r AS (SELECT *, rtrim(city) AS c FROM short_main WHERE city IS NOT NULL),
u AS (
  SELECT yearweek, weeknumber, c AS city, 'Snapp' AS platform, true AS b, snapp_commfree AS cf, snapp_ride AS ride FROM r
  UNION ALL SELECT yearweek, weeknumber, c, 'Tapsi', coalesce(active_joint = 1, false), tapsi_commfree, tapsi_ride FROM r
), a AS (
  SELECT yearweek, weeknumber, city, platform, count(*) FILTER (WHERE b) AS n, count(*) FILTER (WHERE cf > 0) AS cf_drivers,
    coalesce(sum(ride), 0) AS rides, coalesce(sum(ride) FILTER (WHERE cf > 0), 0) AS rides_cf, coalesce(sum(cf), 0) AS cf_sum,
    100.0::DOUBLE * count(*) FILTER (WHERE b AND cf > 0) / nullif(count(*) FILTER (WHERE b), 0) AS cf_rate_pct,
    avg(cf) FILTER (WHERE b AND cf > 0) AS cf_avg, avg(ride) FILTER (WHERE b) AS ride_avg
  FROM u GROUP BY ALL
)
SELECT *, 100.0::DOUBLE * cf_sum / nullif(rides, 0) AS cf_all_share_pct, 100.0::DOUBLE * cf_sum / nullif(rides_cf, 0) AS cf_fc_share_pct FROM a
