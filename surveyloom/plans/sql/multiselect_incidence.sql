-- Share of each multi-select question's respondents (distinct ids) who picked each option, from wide flags.
WITH p AS (SELECT DISTINCT recordID, rtrim(city) AS city FROM short_main WHERE rtrim(city) <> ''),
u AS (
  SELECT recordID, yearweek, 'decline_reason' AS question, 'origin_distance' AS option, (decline_reason__origin_distance IS NOT NULL OR decline_reason__fare IS NOT NULL OR decline_reason__route_not_aligned IS NOT NULL OR decline_reason__ride_type IS NOT NULL OR decline_reason__no_incentive IS NOT NULL OR decline_reason__trip_length IS NOT NULL OR decline_reason__neighborhood IS NOT NULL) AS ans, coalesce(decline_reason__origin_distance = 1, false) AS pick FROM wide_rare
  UNION ALL SELECT recordID, yearweek, 'decline_reason' AS question, 'fare' AS option, (decline_reason__origin_distance IS NOT NULL OR decline_reason__fare IS NOT NULL OR decline_reason__route_not_aligned IS NOT NULL OR decline_reason__ride_type IS NOT NULL OR decline_reason__no_incentive IS NOT NULL OR decline_reason__trip_length IS NOT NULL OR decline_reason__neighborhood IS NOT NULL) AS ans, coalesce(decline_reason__fare = 1, false) AS pick FROM wide_rare
  UNION ALL SELECT recordID, yearweek, 'decline_reason' AS question, 'route_not_aligned' AS option, (decline_reason__origin_distance IS NOT NULL OR decline_reason__fare IS NOT NULL OR decline_reason__route_not_aligned IS NOT NULL OR decline_reason__ride_type IS NOT NULL OR decline_reason__no_incentive IS NOT NULL OR decline_reason__trip_length IS NOT NULL OR decline_reason__neighborhood IS NOT NULL) AS ans, coalesce(decline_reason__route_not_aligned = 1, false) AS pick FROM wide_rare
  UNION ALL SELECT recordID, yearweek, 'decline_reason' AS question, 'ride_type' AS option, (decline_reason__origin_distance IS NOT NULL OR decline_reason__fare IS NOT NULL OR decline_reason__route_not_aligned IS NOT NULL OR decline_reason__ride_type IS NOT NULL OR decline_reason__no_incentive IS NOT NULL OR decline_reason__trip_length IS NOT NULL OR decline_reason__neighborhood IS NOT NULL) AS ans, coalesce(decline_reason__ride_type = 1, false) AS pick FROM wide_rare
  UNION ALL SELECT recordID, yearweek, 'decline_reason' AS question, 'no_incentive' AS option, (decline_reason__origin_distance IS NOT NULL OR decline_reason__fare IS NOT NULL OR decline_reason__route_not_aligned IS NOT NULL OR decline_reason__ride_type IS NOT NULL OR decline_reason__no_incentive IS NOT NULL OR decline_reason__trip_length IS NOT NULL OR decline_reason__neighborhood IS NOT NULL) AS ans, coalesce(decline_reason__no_incentive = 1, false) AS pick FROM wide_rare
  UNION ALL SELECT recordID, yearweek, 'decline_reason' AS question, 'trip_length' AS option, (decline_reason__origin_distance IS NOT NULL OR decline_reason__fare IS NOT NULL OR decline_reason__route_not_aligned IS NOT NULL OR decline_reason__ride_type IS NOT NULL OR decline_reason__no_incentive IS NOT NULL OR decline_reason__trip_length IS NOT NULL OR decline_reason__neighborhood IS NOT NULL) AS ans, coalesce(decline_reason__trip_length = 1, false) AS pick FROM wide_rare
  UNION ALL SELECT recordID, yearweek, 'decline_reason' AS question, 'neighborhood' AS option, (decline_reason__origin_distance IS NOT NULL OR decline_reason__fare IS NOT NULL OR decline_reason__route_not_aligned IS NOT NULL OR decline_reason__ride_type IS NOT NULL OR decline_reason__no_incentive IS NOT NULL OR decline_reason__trip_length IS NOT NULL OR decline_reason__neighborhood IS NOT NULL) AS ans, coalesce(decline_reason__neighborhood = 1, false) AS pick FROM wide_rare
  UNION ALL SELECT recordID, yearweek, 'navigation_familiarity' AS question, 'google_map' AS option, (navigation_familiarity__google_map IS NOT NULL OR navigation_familiarity__waze IS NOT NULL OR navigation_familiarity__neshan IS NOT NULL OR navigation_familiarity__balad IS NOT NULL) AS ans, coalesce(navigation_familiarity__google_map = 1, false) AS pick FROM wide_rare
  UNION ALL SELECT recordID, yearweek, 'navigation_familiarity' AS question, 'waze' AS option, (navigation_familiarity__google_map IS NOT NULL OR navigation_familiarity__waze IS NOT NULL OR navigation_familiarity__neshan IS NOT NULL OR navigation_familiarity__balad IS NOT NULL) AS ans, coalesce(navigation_familiarity__waze = 1, false) AS pick FROM wide_rare
  UNION ALL SELECT recordID, yearweek, 'navigation_familiarity' AS question, 'neshan' AS option, (navigation_familiarity__google_map IS NOT NULL OR navigation_familiarity__waze IS NOT NULL OR navigation_familiarity__neshan IS NOT NULL OR navigation_familiarity__balad IS NOT NULL) AS ans, coalesce(navigation_familiarity__neshan = 1, false) AS pick FROM wide_rare
  UNION ALL SELECT recordID, yearweek, 'navigation_familiarity' AS question, 'balad' AS option, (navigation_familiarity__google_map IS NOT NULL OR navigation_familiarity__waze IS NOT NULL OR navigation_familiarity__neshan IS NOT NULL OR navigation_familiarity__balad IS NOT NULL) AS ans, coalesce(navigation_familiarity__balad = 1, false) AS pick FROM wide_rare
  UNION ALL SELECT recordID, yearweek, 'navigation_installed' AS question, 'google_map' AS option, (navigation_installed__google_map IS NOT NULL OR navigation_installed__waze IS NOT NULL OR navigation_installed__neshan IS NOT NULL OR navigation_installed__balad IS NOT NULL) AS ans, coalesce(navigation_installed__google_map = 1, false) AS pick FROM wide_rare
  UNION ALL SELECT recordID, yearweek, 'navigation_installed' AS question, 'waze' AS option, (navigation_installed__google_map IS NOT NULL OR navigation_installed__waze IS NOT NULL OR navigation_installed__neshan IS NOT NULL OR navigation_installed__balad IS NOT NULL) AS ans, coalesce(navigation_installed__waze = 1, false) AS pick FROM wide_rare
  UNION ALL SELECT recordID, yearweek, 'navigation_installed' AS question, 'neshan' AS option, (navigation_installed__google_map IS NOT NULL OR navigation_installed__waze IS NOT NULL OR navigation_installed__neshan IS NOT NULL OR navigation_installed__balad IS NOT NULL) AS ans, coalesce(navigation_installed__neshan = 1, false) AS pick FROM wide_rare
  UNION ALL SELECT recordID, yearweek, 'navigation_installed' AS question, 'balad' AS option, (navigation_installed__google_map IS NOT NULL OR navigation_installed__waze IS NOT NULL OR navigation_installed__neshan IS NOT NULL OR navigation_installed__balad IS NOT NULL) AS ans, coalesce(navigation_installed__balad = 1, false) AS pick FROM wide_rare
  UNION ALL SELECT recordID, yearweek, 'navigation_used' AS question, 'google_map' AS option, (navigation_used__google_map IS NOT NULL OR navigation_used__waze IS NOT NULL OR navigation_used__neshan IS NOT NULL OR navigation_used__balad IS NOT NULL) AS ans, coalesce(navigation_used__google_map = 1, false) AS pick FROM wide_rare
  UNION ALL SELECT recordID, yearweek, 'navigation_used' AS question, 'waze' AS option, (navigation_used__google_map IS NOT NULL OR navigation_used__waze IS NOT NULL OR navigation_used__neshan IS NOT NULL OR navigation_used__balad IS NOT NULL) AS ans, coalesce(navigation_used__waze = 1, false) AS pick FROM wide_rare
  UNION ALL SELECT recordID, yearweek, 'navigation_used' AS question, 'neshan' AS option, (navigation_used__google_map IS NOT NULL OR navigation_used__waze IS NOT NULL OR navigation_used__neshan IS NOT NULL OR navigation_used__balad IS NOT NULL) AS ans, coalesce(navigation_used__neshan = 1, false) AS pick FROM wide_rare
  UNION ALL SELECT recordID, yearweek, 'navigation_used' AS question, 'balad' AS option, (navigation_used__google_map IS NOT NULL OR navigation_used__waze IS NOT NULL OR navigation_used__neshan IS NOT NULL OR navigation_used__balad IS NOT NULL) AS ans, coalesce(navigation_used__balad = 1, false) AS pick FROM wide_rare
),
j AS (SELECT u.recordID, u.yearweek, p.city, question, option, bool_or(pick) AS pick FROM u JOIN p ON u.recordID = p.recordID WHERE ans GROUP BY ALL)
SELECT yearweek, city, question, option, count(*) AS respondents, count(*) FILTER (WHERE pick) AS picked,
  100.0::DOUBLE * count(*) FILTER (WHERE pick) / count(*) AS pct
FROM j GROUP BY ALL
