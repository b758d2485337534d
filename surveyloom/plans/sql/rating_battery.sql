-- Answer count and mean of six rating questions per (yearweek, city) over responses with a rare row.
WITH j AS (SELECT m.yearweek, rtrim(m.city) AS city, r.snapp_refer_others, r.tapsi_refer_others,
             r.snapp_speed_satisfaction, r.tapsi_speed_satisfaction,
             r.snapp_distancetooring_time_satisfaction, r.tapsi_distancetooring_time_satisfaction
           FROM short_main m JOIN short_rare r ON m.recordID = r.recordID WHERE rtrim(m.city) <> ''),
u AS (SELECT yearweek, city, 'snapp_refer_others' AS question, snapp_refer_others AS v FROM j
      UNION ALL SELECT yearweek, city, 'tapsi_refer_others', tapsi_refer_others FROM j
      UNION ALL SELECT yearweek, city, 'snapp_speed_satisfaction', snapp_speed_satisfaction FROM j
      UNION ALL SELECT yearweek, city, 'tapsi_speed_satisfaction', tapsi_speed_satisfaction FROM j
      UNION ALL SELECT yearweek, city, 'snapp_distancetooring_time_satisfaction', snapp_distancetooring_time_satisfaction FROM j
      UNION ALL SELECT yearweek, city, 'tapsi_distancetooring_time_satisfaction', tapsi_distancetooring_time_satisfaction FROM j)
SELECT yearweek, city, question, count(v) AS answered, avg(v) AS mean FROM u GROUP BY ALL
