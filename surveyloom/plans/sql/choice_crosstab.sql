-- Count and share of each answer to eight single-choice questions per (yearweek, city).
WITH j AS (SELECT m.yearweek, rtrim(m.city) AS city, r.snapp_register_type, r.tapsi_register_type,
             r.snapp_better_income, r.tapsi_better_income, r.max_demand, r.demand_process, r.gps_problem, r.snapp_CS_satisfaction_important_reason
           FROM short_main m JOIN short_rare r ON m.recordID = r.recordID WHERE rtrim(m.city) <> ''),
u AS (SELECT yearweek, city, 'snapp_register_type' AS question, rtrim(snapp_register_type) AS answer FROM j
      UNION ALL SELECT yearweek, city, 'tapsi_register_type', rtrim(tapsi_register_type) FROM j
      UNION ALL SELECT yearweek, city, 'snapp_better_income', rtrim(snapp_better_income) FROM j
      UNION ALL SELECT yearweek, city, 'tapsi_better_income', rtrim(tapsi_better_income) FROM j
      UNION ALL SELECT yearweek, city, 'max_demand', rtrim(max_demand) FROM j
      UNION ALL SELECT yearweek, city, 'demand_process', rtrim(demand_process) FROM j
      UNION ALL SELECT yearweek, city, 'gps_problem', rtrim(gps_problem) FROM j
      UNION ALL SELECT yearweek, city, 'snapp_CS_satisfaction_important_reason', rtrim(snapp_CS_satisfaction_important_reason) FROM j),
a AS (SELECT yearweek, city, question, answer, count(*) AS n FROM u WHERE answer <> '' GROUP BY ALL)
SELECT *, 100.0::DOUBLE * n / sum(n) OVER (PARTITION BY yearweek, city, question) AS share_pct FROM a
