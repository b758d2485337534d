-- Weekly NPS per present city and platform over main rows paired with their rare rows; gate of 10 rows.
WITH b AS (
  SELECT rtrim(m.city) AS city, m.yearweek, r.snapp_recommend AS s, r.tapsidriver_tapsi_recommend AS t
  FROM short_main m LEFT JOIN short_rare r ON m.recordID = r.recordID
  WHERE m.yearweek IS NOT NULL AND rtrim(m.city) <> ''
), a AS (
  SELECT city, yearweek, count(*) AS n,
    count(s) AS sa, count(*) FILTER (WHERE s >= 9) AS sp, count(*) FILTER (WHERE s BETWEEN 7 AND 8) AS sm,
    count(*) FILTER (WHERE s <= 6) AS sd,
    count(t) AS ta, count(*) FILTER (WHERE t >= 9) AS tp, count(*) FILTER (WHERE t BETWEEN 7 AND 8) AS tm,
    count(*) FILTER (WHERE t <= 6) AS td
  FROM b GROUP BY city, yearweek HAVING count(*) >= 10
)
SELECT city, CAST(yearweek AS INTEGER) AS yearweek, n,
  sa AS snapp_answers, 100.0::DOUBLE * sp / nullif(sa, 0) AS snapp_promoter_pct,
  100.0::DOUBLE * sm / nullif(sa, 0) AS snapp_passive_pct, 100.0::DOUBLE * sd / nullif(sa, 0) AS snapp_detractor_pct,
  100.0::DOUBLE * sp / nullif(sa, 0) - 100.0::DOUBLE * sd / nullif(sa, 0) AS snapp_nps,
  ta AS tapsi_answers, 100.0::DOUBLE * tp / nullif(ta, 0) AS tapsi_promoter_pct,
  100.0::DOUBLE * tm / nullif(ta, 0) AS tapsi_passive_pct, 100.0::DOUBLE * td / nullif(ta, 0) AS tapsi_detractor_pct,
  100.0::DOUBLE * tp / nullif(ta, 0) - 100.0::DOUBLE * td / nullif(ta, 0) AS tapsi_nps
FROM a
