-- Dissatisfaction reasons with both platforms side by side; competitor share negated.
SELECT reason,
  CAST(coalesce(sum(mentions) FILTER (WHERE platform = 'Snapp'), 0) AS BIGINT) AS snapp_mentions,
  coalesce(sum(share_pct) FILTER (WHERE platform = 'Snapp'), 0) AS snapp_share_pct,
  CAST(coalesce(sum(mentions) FILTER (WHERE platform = 'Tapsi'), 0) AS BIGINT) AS tapsi_mentions,
  -coalesce(sum(share_pct) FILTER (WHERE platform = 'Tapsi'), 0) AS tapsi_share_pct_neg
FROM {{dissatisfaction_mentions}} GROUP BY reason
