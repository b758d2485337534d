-- Count of each present answer per question of long_main and its share of the question's answers.
WITH a AS (
  SELECT rtrim(question) AS question, rtrim(answer) AS answer, count(*) AS n
  FROM long_main WHERE rtrim(answer) <> '' GROUP BY ALL
)
SELECT *, 100.0::DOUBLE * n / sum(n) OVER (PARTITION BY question) AS share_pct FROM a
