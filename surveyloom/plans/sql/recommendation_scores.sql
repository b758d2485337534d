-- Mean recommendation scores and in-app navigation ratings per (week, city) over responses with a rare row.
SELECT m.yearweek, m.weeknumber, rtrim(m.city) AS city, count(*) AS n,
  avg(snapp_recommend) AS snapp_reco_avg, avg(snappdriver_tapsi_recommend) AS snappdriver_tapsi_reco_avg,
  avg(tapsidriver_tapsi_recommend) AS tapsidriver_tapsi_reco_avg, avg(recommendation_googlemap) AS googlemap_reco_avg,
  avg(recommendation_waze) AS waze_reco_avg, avg(recommendation_neshan) AS neshan_reco_avg, avg(recommendation_balad) AS balad_reco_avg,
  avg(snapp_navigation_app_satisfaction) AS snapp_nav_sat_avg, avg(tapsi_in_app_navigation_satisfaction) AS tapsi_nav_sat_avg
FROM short_main m JOIN short_rare r ON m.recordID = r.recordID
WHERE m.city IS NOT NULL GROUP BY m.yearweek, m.weeknumber, rtrim(m.city)
