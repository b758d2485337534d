-- Share of each multi-select question's respondents (distinct ids) who gave each answer, from long rows.
WITH p AS (SELECT DISTINCT recordID, rtrim(city) AS city FROM short_main WHERE rtrim(city) <> ''),
l AS (SELECT DISTINCT l.recordID, l.yearweek, p.city, rtrim(l.question) AS question, rtrim(l.answer) AS answer
      FROM long_rare l JOIN p ON l.recordID = p.recordID
      WHERE rtrim(l.question_type) = 'multi' AND rtrim(l.answer) <> ''),
r AS (SELECT yearweek, city, question, count(DISTINCT recordID) AS respondents FROM l GROUP BY ALL),
k AS (SELECT yearweek, city, question, answer, count(DISTINCT recordID) AS picked FROM l GROUP BY ALL)
SELECT k.yearweek, k.city, k.question, k.answer, r.respondents, k.picked, 100.0::DOUBLE * k.picked / r.respondents AS pct
FROM k JOIN r ON k.yearweek IS NOT DISTINCT FROM r.yearweek AND k.city = r.city AND k.question IS NOT DISTINCT FROM r.question
