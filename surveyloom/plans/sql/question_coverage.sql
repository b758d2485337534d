-- Respondents and answers per question and week of each table, also for weeks in which nobody answered.
WITH a AS (
  SELECT 'short_main' AS table_name, yearweek, recordID, c AS question, answer FROM (UNPIVOT (SELECT yearweek, recordID,
    coalesce(COLUMNS(* EXCLUDE (yearweek, recordID, datetime, _source_file, weeknumber))::VARCHAR, '') FROM short_main) ON COLUMNS(* EXCLUDE (yearweek, recordID)) INTO NAME c VALUE answer)
  UNION ALL
  SELECT 'short_rare' AS table_name, yearweek, recordID, c AS question, answer FROM (UNPIVOT (SELECT yearweek, recordID,
    coalesce(COLUMNS(* EXCLUDE (yearweek, recordID, datetime, _source_file, weeknumber))::VARCHAR, '') FROM short_rare) ON COLUMNS(* EXCLUDE (yearweek, recordID)) INTO NAME c VALUE answer)
  UNION ALL
  SELECT 'wide_main' AS table_name, yearweek, recordID, split_part(c, '__', 1) AS question, answer FROM (UNPIVOT (SELECT yearweek, recordID,
    coalesce(COLUMNS(* EXCLUDE (yearweek, recordID, datetime, _source_file, weeknumber))::VARCHAR, '') FROM wide_main) ON COLUMNS(* EXCLUDE (yearweek, recordID)) INTO NAME c VALUE answer)
  UNION ALL
  SELECT 'wide_rare' AS table_name, yearweek, recordID, split_part(c, '__', 1) AS question, answer FROM (UNPIVOT (SELECT yearweek, recordID,
    coalesce(COLUMNS(* EXCLUDE (yearweek, recordID, datetime, _source_file, weeknumber))::VARCHAR, '') FROM wide_rare) ON COLUMNS(* EXCLUDE (yearweek, recordID)) INTO NAME c VALUE answer)
  UNION ALL
  SELECT 'long_main', yearweek, recordID, nullif(rtrim(question, ' '), ''), answer FROM long_main
  UNION ALL
  SELECT 'long_rare', yearweek, recordID, nullif(rtrim(question, ' '), ''), answer FROM long_rare),
w AS (SELECT table_name, yearweek, count(DISTINCT recordID) AS respondents FROM a GROUP BY ALL),
q AS (SELECT DISTINCT table_name, question FROM a WHERE question IS NOT NULL),
n AS (SELECT table_name, yearweek, question, count(DISTINCT recordID) AS answered FROM a WHERE trim(answer, ' ') <> '' AND answer <> 'nan' GROUP BY ALL)
SELECT q.table_name, q.question, w.yearweek, respondents, coalesce(answered, 0) AS answered, 100.0 * coalesce(answered, 0) / respondents AS answered_pct
FROM q JOIN w USING (table_name)
LEFT JOIN n ON n.table_name = q.table_name AND n.question = q.question AND n.yearweek IS NOT DISTINCT FROM w.yearweek
