-- Incentive amount brackets per platform and (week, city); competitor over joint drivers.
WITH r AS (SELECT *, rtrim(city) AS c FROM short_main WHERE city IS NOT NULL),
u AS (
  SELECT yearweek, weeknumber, c AS city, 'Snapp' AS platform, rtrim(snapp_incentive_rial_details) AS bracket FROM r
  UNION ALL SELECT yearweek, weeknumber, c, 'Tapsi', rtrim(tapsi_incentive_rial_details) FROM r WHERE active_joint = 1
), a AS (SELECT yearweek, weeknumber, city, platform, bracket, count(*) AS n FROM u WHERE bracket <> '' GROUP BY ALL),
o AS (SELECT * FROM (VALUES ('<20k',1),('20_40k',2),('40_60k',3),('<50k',4),('50_100k',5),('50_200k',6),('50_250k',7),
  ('60_80k',8),('80_100k',9),('< 100k',10),('100_150k',11),('100_200k',12),('100_250k',13),('150_200k',14),('200_300k',15),
  ('200_400k',16),('250_500k',17),('300_500k',18),('400_600k',19),('500_750k',20),('>500k',21),('600_800k',22),('750k_1m',23),
  ('800k_1m',24),('1m_1.25m',25),('>1m',26),('1.25m_1.5m',27),('>1.5m',28)) t(label, k))
SELECT a.*, CAST(sum(n) OVER (PARTITION BY yearweek, city, platform) AS BIGINT) AS total,
  100.0::DOUBLE * n / sum(n) OVER (PARTITION BY yearweek, city, platform) AS share_pct,
  CAST(coalesce(o.k, 99) AS INTEGER) AS sort_key
FROM a LEFT JOIN o ON a.bracket = o.label
