-- Weekly funnel cost per city and platform in the latest week; a lone participation rate is halved.
SELECT city, platform, unit_cost,
  population * (got_msg_pct / 100.0::DOUBLE) * (free_msg_pct / 100.0::DOUBLE)
    * CASE WHEN part_free_pct IS NULL AND part_money_free_pct IS NULL THEN NULL
           ELSE (coalesce(part_free_pct, 0) / 100.0::DOUBLE + coalesce(part_money_free_pct, 0) / 100.0::DOUBLE) / 2 END
    * unit_cost AS cost
FROM {{parts/cost_inputs}}
