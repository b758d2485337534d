-- Inactivity buckets merged into under- and over-one-month bands per (yearweek, city), gated on 30.
WITH v AS ({{inactivity_before_incentive}}),
t AS (SELECT yearweek, city, max(n_total) AS nt FROM v GROUP BY yearweek, city),
b AS (SELECT *, CASE WHEN bucket IN ('Same Day', '1_3 Day Before', '3_7 Days Before', '8_14 Days Before', '15_30 Days_Before') THEN 'under_1_month'
                     WHEN bucket IN ('1_2 Month Before', '2_3 Month Before', '3_6Month Before', '>6 Month Before') THEN 'over_1_month' END AS band FROM v)
SELECT b.yearweek, b.city, band, CAST(sum(n) AS BIGINT) AS n, CAST(max(t.nt) AS BIGINT) AS n_total,
  CASE WHEN max(t.nt) >= 30 THEN 100.0::DOUBLE * sum(n) / nullif(max(t.nt), 0) END AS pct
FROM b JOIN t ON b.yearweek = t.yearweek AND b.city = t.city
WHERE band IS NOT NULL GROUP BY b.yearweek, b.city, band
