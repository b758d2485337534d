-- Respondents who use each word in their answers to free-text questions.
WITH r AS (SELECT yearweek, recordID, rtrim(question, ' ') AS question, answer, question_type FROM (FROM long_main UNION ALL BY NAME FROM long_rare) WHERE rtrim(question, ' ') <> ''),
w AS (SELECT DISTINCT yearweek, question, recordID,
    unnest(regexp_extract_all(lower(replace(translate(answer, chr(1610) || chr(1609) || chr(1603), chr(1740) || chr(1740) || chr(1705)), chr(8204), '')), '[\p{L}\p{M}\p{Nd}]+')) AS word
  FROM r WHERE question IN (SELECT question FROM r WHERE question_type = 'text')),
c AS (SELECT yearweek, question, count(DISTINCT recordID) AS commenters FROM w GROUP BY ALL)
SELECT w.yearweek, w.question, word, count(*) AS respondents, any_value(c.commenters) AS commenters, 100.0 * count(*) / any_value(c.commenters) AS share_pct
FROM w JOIN c ON c.question = w.question AND c.yearweek IS NOT DISTINCT FROM w.yearweek GROUP BY ALL
