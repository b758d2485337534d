-- Repeated, contradictory and orphaned responses of each table, and their missing and contradictory week keys.
SELECT 'short_main' AS table_name, count(*) AS n_rows, count(DISTINCT recordID) AS n_ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM short_main) d) AS repeated_rows,
  (SELECT count(*) FROM (SELECT recordID FROM (SELECT DISTINCT * FROM short_main) d GROUP BY recordID HAVING count(*) > 1) c) AS conflicting_ids,
  count(DISTINCT recordID) FILTER (WHERE recordID NOT IN (SELECT recordID FROM short_main)) AS orphan_ids,
  count(*) FILTER (WHERE yearweek IS NULL) AS no_week_rows,
  (SELECT count(DISTINCT a.recordID) FROM short_main a JOIN short_main m ON a.recordID = m.recordID AND a.yearweek <> m.yearweek) AS week_conflict_ids
FROM short_main
UNION ALL SELECT 'short_rare' AS table_name, count(*) AS n_rows, count(DISTINCT recordID) AS n_ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM short_rare) d) AS repeated_rows,
  (SELECT count(*) FROM (SELECT recordID FROM (SELECT DISTINCT * FROM short_rare) d GROUP BY recordID HAVING count(*) > 1) c) AS conflicting_ids,
  count(DISTINCT recordID) FILTER (WHERE recordID NOT IN (SELECT recordID FROM short_main)) AS orphan_ids,
  count(*) FILTER (WHERE yearweek IS NULL) AS no_week_rows,
  (SELECT count(DISTINCT a.recordID) FROM short_rare a JOIN short_main m ON a.recordID = m.recordID AND a.yearweek <> m.yearweek) AS week_conflict_ids
FROM short_rare
UNION ALL SELECT 'wide_main' AS table_name, count(*) AS n_rows, count(DISTINCT recordID) AS n_ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wide_main) d) AS repeated_rows,
  (SELECT count(*) FROM (SELECT recordID FROM (SELECT DISTINCT * FROM wide_main) d GROUP BY recordID HAVING count(*) > 1) c) AS conflicting_ids,
  count(DISTINCT recordID) FILTER (WHERE recordID NOT IN (SELECT recordID FROM short_main)) AS orphan_ids,
  count(*) FILTER (WHERE yearweek IS NULL) AS no_week_rows,
  (SELECT count(DISTINCT a.recordID) FROM wide_main a JOIN short_main m ON a.recordID = m.recordID AND a.yearweek <> m.yearweek) AS week_conflict_ids
FROM wide_main
UNION ALL SELECT 'wide_rare' AS table_name, count(*) AS n_rows, count(DISTINCT recordID) AS n_ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wide_rare) d) AS repeated_rows,
  (SELECT count(*) FROM (SELECT recordID FROM (SELECT DISTINCT * FROM wide_rare) d GROUP BY recordID HAVING count(*) > 1) c) AS conflicting_ids,
  count(DISTINCT recordID) FILTER (WHERE recordID NOT IN (SELECT recordID FROM short_main)) AS orphan_ids,
  count(*) FILTER (WHERE yearweek IS NULL) AS no_week_rows,
  (SELECT count(DISTINCT a.recordID) FROM wide_rare a JOIN short_main m ON a.recordID = m.recordID AND a.yearweek <> m.yearweek) AS week_conflict_ids
FROM wide_rare
UNION ALL SELECT 'long_main' AS table_name, count(*) AS n_rows, count(DISTINCT recordID) AS n_ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM long_main) d) AS repeated_rows,
  CAST(NULL AS BIGINT) AS conflicting_ids,
  count(DISTINCT recordID) FILTER (WHERE recordID NOT IN (SELECT recordID FROM short_main)) AS orphan_ids,
  count(*) FILTER (WHERE yearweek IS NULL) AS no_week_rows,
  (SELECT count(DISTINCT a.recordID) FROM long_main a JOIN short_main m ON a.recordID = m.recordID AND a.yearweek <> m.yearweek) AS week_conflict_ids
FROM long_main
UNION ALL SELECT 'long_rare' AS table_name, count(*) AS n_rows, count(DISTINCT recordID) AS n_ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM long_rare) d) AS repeated_rows,
  CAST(NULL AS BIGINT) AS conflicting_ids,
  count(DISTINCT recordID) FILTER (WHERE recordID NOT IN (SELECT recordID FROM short_main)) AS orphan_ids,
  count(*) FILTER (WHERE yearweek IS NULL) AS no_week_rows,
  (SELECT count(DISTINCT a.recordID) FROM long_rare a JOIN short_main m ON a.recordID = m.recordID AND a.yearweek <> m.yearweek) AS week_conflict_ids
FROM long_rare
