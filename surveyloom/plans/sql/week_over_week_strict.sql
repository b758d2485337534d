-- Change of the magical-window awareness per city from the ISO week seven days earlier, both gated.
WITH v AS (
  SELECT city, yearweek, CASE WHEN sum(n) >= 30 THEN 100.0::DOUBLE * sum(n_yes) / nullif(sum(n), 0) END AS v
  FROM {{lucky_wheel}} GROUP BY city, yearweek
), m AS (
  SELECT *, make_date(2000 + yearweek // 100, 1, 4) AS jan4 FROM v
), p AS (
  SELECT *, CAST(jan4 - CAST(isodow(jan4) - 1 AS INTEGER) + CAST((yearweek % 100 - 1) * 7 - 7 AS INTEGER) AS DATE) AS prev_monday FROM m
), k AS (
  SELECT *, CAST((isoyear(prev_monday) % 100) * 100 + weekofyear(prev_monday) AS INTEGER) AS pw FROM p
)
SELECT k.city, k.yearweek, k.v AS cur, q.v AS prev, k.v - q.v AS delta
FROM k LEFT JOIN v q ON q.city = k.city AND q.yearweek = k.pw
