-- Rare long answers per question, answer and respondent city (distinct id-city pairs).
WITH p AS (SELECT DISTINCT recordID, rtrim(city) AS city FROM short_main WHERE rtrim(city) <> '')
SELECT rtrim(l.question) AS question, rtrim(l.answer) AS answer, p.city, count(*) AS n
FROM long_rare l JOIN p ON l.recordID = p.recordID
WHERE rtrim(l.answer) <> ''
GROUP BY ALL
