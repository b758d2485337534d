-- Weekly NPS points per platform series, dropping NULL points and series under three points.
WITH v AS ({{weekly_nps}}),
u AS (SELECT 'snapp_nps' AS series, yearweek, snapp_nps AS value FROM v WHERE snapp_nps IS NOT NULL
      UNION ALL SELECT 'tapsi_nps', yearweek, tapsi_nps FROM v WHERE tapsi_nps IS NOT NULL)
SELECT * FROM u WHERE series IN (SELECT series FROM u GROUP BY series HAVING count(*) >= 3)
