-- Drivers with commission-free rides per city and platform in the latest week.
SELECT city, platform, population, cf_rate_pct / 100.0::DOUBLE AS free_ride_rate,
  population * (cf_rate_pct / 100.0::DOUBLE) AS drivers
FROM {{parts/cost_inputs}}
