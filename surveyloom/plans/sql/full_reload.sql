-- The reloaded table: every upload row whose id converts, converted, with derived week keys.
SELECT recordID, datetime, _source_file, weeknumber, yearweek, city, gender, age, age_group, cooperation_type, active_joint, snapp_ride, tapsi_ride, snapp_fare_satisfaction, tapsi_fare_satisfaction, snapp_overall_satisfaction_snapp, snapp_incentive, snapp_gotmessage_text_incentive, snapp_incentive_rial_details, comment FROM {{parts/prepared_upload}} p WHERE recordID IS NOT NULL
