-- Mentions of each dissatisfaction reason per platform and their share of the platform's mentions.
WITH u AS (
  SELECT 'Snapp' AS platform, 'Not Available' AS reason, sum(snapp_last_incentive_unsatisfaction__not_available) AS s FROM wide_main
  UNION ALL SELECT 'Snapp', 'Improper Amount', sum(snapp_last_incentive_unsatisfaction__improper_amount) FROM wide_main
  UNION ALL SELECT 'Snapp', 'No Time todo', sum(snapp_last_incentive_unsatisfaction__no_time_todo) FROM wide_main
  UNION ALL SELECT 'Snapp', 'difficult', sum(snapp_last_incentive_unsatisfaction__difficult) FROM wide_main
  UNION ALL SELECT 'Snapp', 'Non Payment', sum(snapp_last_incentive_unsatisfaction__non_payment) FROM wide_main
  UNION ALL SELECT 'Tapsi', 'Not Available', sum(tapsi_incentive_unsatisfaction__not_available) FROM wide_main
  UNION ALL SELECT 'Tapsi', 'Improper Amount', sum(tapsi_incentive_unsatisfaction__improper_amount) FROM wide_main
  UNION ALL SELECT 'Tapsi', 'No Time todo', sum(tapsi_incentive_unsatisfaction__no_time_todo) FROM wide_main
  UNION ALL SELECT 'Tapsi', 'difficult', sum(tapsi_incentive_unsatisfaction__difficult) FROM wide_main
  UNION ALL SELECT 'Tapsi', 'Non Payment', sum(tapsi_incentive_unsatisfaction__non_payment) FROM wide_main
), c AS (SELECT platform, reason, CAST(coalesce(s, 0) AS BIGINT) AS mentions FROM u)
SELECT *, 100.0::DOUBLE * mentions / nullif(sum(mentions) OVER (PARTITION BY platform), 0) AS share_pct FROM c
