-- Row-level base: each main row with every rare row of its id (or none), week label, driver type and renamed ratings.
SELECT CAST(m.recordID AS BIGINT) AS recordID, CAST(m.yearweek AS INTEGER) AS yearweek,
  CAST(CAST(floor(m.yearweek / 100) AS INTEGER) AS STRING) || '-' || lpad(CAST(m.yearweek % 100 AS STRING), 2, '0') AS week_label,
  CAST(m.weeknumber AS INTEGER) AS weeknumber, rtrim(m.city) AS city,
  CASE WHEN m.tapsi_ride IS NULL OR m.tapsi_ride = 0 THEN 'Snapp Exclusive' ELSE 'Joint' END AS driver_type,
  CAST(m.active_joint AS INTEGER) AS active_joint, m.cooperation_type,
  CAST(m.snapp_ride AS DOUBLE) AS snapp_ride, CAST(m.tapsi_ride AS DOUBLE) AS tapsi_ride,
  CAST(m.snapp_fare_satisfaction AS INTEGER) AS snapp_fare_satisfaction,
  CAST(m.tapsi_fare_satisfaction AS INTEGER) AS tapsi_fare_satisfaction,
  CAST(m.snapp_overall_satisfaction_snapp AS INTEGER) AS snapp_overall,
  CAST(r.tapsi_overall_satisfaction_tapsi AS INTEGER) AS tapsi_overall,
  CAST(m.snapp_overall_incentive_satisfaction AS INTEGER) AS snapp_incentive_rating,
  CAST(m.tapsi_overall_incentive_satisfaction AS INTEGER) AS tapsi_incentive_rating,
  CAST(r.snapp_recommend AS INTEGER) AS snapp_recommend,
  CAST(r.tapsidriver_tapsi_recommend AS INTEGER) AS tapsi_recommend,
  CAST(m.snapp_incentive AS DOUBLE) AS snapp_incentive, CAST(m.tapsi_incentive AS DOUBLE) AS tapsi_incentive
FROM short_main m LEFT JOIN short_rare r ON m.recordID = r.recordID
