-- Respondent-weighted joining-bonus awareness per week and platform, gated on 30 answers.
SELECT yearweek, platform, CAST(sum(yes) AS BIGINT) AS num, CAST(sum(answered) AS BIGINT) AS den,
  CASE WHEN sum(answered) >= 30 THEN 100.0::DOUBLE * sum(yes) / nullif(sum(answered), 0) END AS rate
FROM {{joining_bonus}} GROUP BY yearweek, platform
