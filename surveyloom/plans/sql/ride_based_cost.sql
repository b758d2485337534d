-- Weekly ride-based cost per city and platform in the latest week.
SELECT city, platform, unit_cost, population * (cf_rate_pct / 100.0::DOUBLE) * unit_cost AS cost
FROM {{parts/cost_inputs}}
