-- Incentive amounts, durations and driver personas as percentages per (yearweek, city), blank under 30 answers.
WITH u AS (
  SELECT 'amount' AS view, yearweek, city, platform AS series, bracket AS category, sort_key, n, total FROM {{incentive_amount_distribution}}
  UNION ALL SELECT 'duration' AS view, yearweek, city, platform AS series, bucket AS category, sort_key, n, total FROM {{incentive_duration_distribution}}
  UNION ALL SELECT 'persona' AS view, yearweek, city, dimension AS series, category AS category, sort_key, n, total FROM {{persona_distribution}}
)
SELECT view, yearweek, city, series, category, max(sort_key) AS sort_key, CAST(sum(n) AS BIGINT) AS n, CAST(max(total) AS BIGINT) AS n_total,
  CASE WHEN max(total) >= 30 THEN 100.0::DOUBLE * sum(n) / max(total) END AS pct
FROM u WHERE yearweek IS NOT NULL GROUP BY view, yearweek, city, series, category
