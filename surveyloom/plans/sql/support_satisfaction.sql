-- Customer-support ratings and solved rate per (week, city) over responses with a rare row.
SELECT m.yearweek, m.weeknumber, rtrim(m.city) AS city, count(*) AS n,
  avg(snapp_CS_satisfaction_overall) AS snapp_cs_overall, avg(snapp_CS_satisfaction_waittime) AS snapp_cs_waittime,
  avg(snapp_CS_satisfaction_solution) AS snapp_cs_solution, avg(snapp_CS_satisfaction_behaviour) AS snapp_cs_behaviour,
  avg(snapp_CS_satisfaction_relevance) AS snapp_cs_relevance,
  100.0::DOUBLE * count(*) FILTER (WHERE rtrim(snapp_CS_solved) = 'Yes') / count(*) AS snapp_solved_pct,
  avg(tapsi_CS_satisfaction_overall) AS tapsi_cs_overall, avg(tapsi_CS_satisfaction_waittime) AS tapsi_cs_waittime,
  avg(tapsi_CS_satisfaction_solution) AS tapsi_cs_solution, avg(tapsi_CS_satisfaction_behaviour) AS tapsi_cs_behaviour,
  avg(tapsi_CS_satisfaction_relevance) AS tapsi_cs_relevance,
  100.0::DOUBLE * count(*) FILTER (WHERE rtrim(tapsi_CS_solved) = 'Yes') / count(*) AS tapsi_solved_pct
FROM short_main m JOIN short_rare r ON m.recordID = r.recordID
WHERE m.city IS NOT NULL GROUP BY m.yearweek, m.weeknumber, rtrim(m.city)
