-- The twelve most answered long-table questions and their fifteen largest answers.
WITH v AS (SELECT * FROM {{answer_distribution}}),
q AS (SELECT question FROM v GROUP BY question ORDER BY sum(n) DESC, question ASC NULLS FIRST LIMIT 12),
r AS (SELECT v.*, row_number() OVER (PARTITION BY v.question ORDER BY n DESC, answer ASC) AS rank
      FROM v JOIN q ON v.question IS NOT DISTINCT FROM q.question)
SELECT question, answer, n, share_pct, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 15
