-- Respondents per city, amount bracket and platform; competitor over joint drivers.
WITH b AS (
  SELECT rtrim(city) AS city, m.snapp_incentive_rial_details, m.tapsi_incentive_rial_details, m.active_joint
  FROM short_main m LEFT JOIN short_rare r ON m.recordID = r.recordID WHERE rtrim(city) <> ''
), u AS (
  SELECT city, rtrim(snapp_incentive_rial_details) AS bracket, 'Snapp' AS platform FROM b
  UNION ALL SELECT city, rtrim(tapsi_incentive_rial_details), 'Tapsi' FROM b WHERE active_joint = 1
)
SELECT city, bracket, platform, count(*) AS n FROM u WHERE bracket <> '' GROUP BY ALL
