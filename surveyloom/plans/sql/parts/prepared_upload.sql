-- The upload batch converted and given derived week keys.
SELECT recordID, datetime, _source_file, weeknumber, CAST(coalesce(CASE WHEN regexp_full_match(_source_file, 'Data Raw Driver \d{4}\.xlsx') THEN CAST(substr(_source_file, 17, 4) AS INTEGER) END, CAST((isoyear(datetime) % 100) * 100 + weekofyear(datetime) AS INTEGER), 2500 + weeknumber) AS INTEGER) AS yearweek, city, gender, age, age_group, cooperation_type, active_joint, snapp_ride, tapsi_ride, snapp_fare_satisfaction, tapsi_fare_satisfaction, snapp_overall_satisfaction_snapp, snapp_incentive, snapp_gotmessage_text_incentive, snapp_incentive_rial_details, comment, bad_values FROM {{conform_types}}
