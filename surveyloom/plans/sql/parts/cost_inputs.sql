-- Funnel, ride shares and constants of the latest week per (city, platform), with the unit cost.
WITH f AS ({{parts/cf_funnel_week_city}}), r AS ({{parts/cf_rides_week_city}}),
k AS (SELECT DISTINCT * FROM city_constants)
SELECT f.yearweek, f.city, f.platform, f.got_msg_pct, f.free_msg_pct, f.part_free_pct, f.part_money_free_pct,
  r.cf_rate_pct, r.cf_fc_share_pct, k.population, k.rides_per_driver, k.commission, k.avg_fare,
  k.rides_per_driver * (r.cf_fc_share_pct / 100.0::DOUBLE) * k.commission * k.avg_fare AS unit_cost
FROM f JOIN r ON f.yearweek = r.yearweek AND f.city = r.city AND f.platform = r.platform
JOIN k ON k.city = f.city AND k.platform = f.platform
WHERE f.yearweek = (SELECT max(yearweek) FROM f)
