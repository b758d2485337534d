-- Magical-window awareness and mean wheel amount among joint drivers per (week, city).
SELECT yearweek, weeknumber, rtrim(city) AS city, count(*) FILTER (WHERE active_joint = 1) AS n,
  count(*) FILTER (WHERE active_joint = 1 AND rtrim(tapsi_magical_window) = 'Yes') AS n_yes,
  100.0::DOUBLE * count(*) FILTER (WHERE active_joint = 1 AND rtrim(tapsi_magical_window) = 'Yes') / nullif(count(*) FILTER (WHERE active_joint = 1), 0) AS yes_pct,
  avg(wheel) FILTER (WHERE active_joint = 1) AS wheel_avg
FROM short_main WHERE city IS NOT NULL GROUP BY yearweek, weeknumber, rtrim(city)
