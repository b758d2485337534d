-- Every upload row converted to the declared types; blanks and unparseable text become NULL and are counted.
WITH t AS (SELECT *,
  CASE WHEN trim(recordID) NOT IN ('', 'nan') THEN trim(recordID) END AS v_recordID,
  CASE WHEN trim(datetime) NOT IN ('', 'nan') THEN trim(datetime) END AS v_datetime,
  CASE WHEN trim(_source_file) NOT IN ('', 'nan') THEN trim(_source_file) END AS v__source_file,
  CASE WHEN trim(weeknumber) NOT IN ('', 'nan') THEN trim(weeknumber) END AS v_weeknumber,
  CASE WHEN trim(city) NOT IN ('', 'nan') THEN trim(city) END AS v_city,
  CASE WHEN trim(gender) NOT IN ('', 'nan') THEN trim(gender) END AS v_gender,
  CASE WHEN trim(age) NOT IN ('', 'nan') THEN trim(age) END AS v_age,
  CASE WHEN trim(age_group) NOT IN ('', 'nan') THEN trim(age_group) END AS v_age_group,
  CASE WHEN trim(cooperation_type) NOT IN ('', 'nan') THEN trim(cooperation_type) END AS v_cooperation_type,
  CASE WHEN trim(active_joint) NOT IN ('', 'nan') THEN trim(active_joint) END AS v_active_joint,
  CASE WHEN trim(snapp_ride) NOT IN ('', 'nan') THEN trim(snapp_ride) END AS v_snapp_ride,
  CASE WHEN trim(tapsi_ride) NOT IN ('', 'nan') THEN trim(tapsi_ride) END AS v_tapsi_ride,
  CASE WHEN trim(snapp_fare_satisfaction) NOT IN ('', 'nan') THEN trim(snapp_fare_satisfaction) END AS v_snapp_fare_satisfaction,
  CASE WHEN trim(tapsi_fare_satisfaction) NOT IN ('', 'nan') THEN trim(tapsi_fare_satisfaction) END AS v_tapsi_fare_satisfaction,
  CASE WHEN trim(snapp_overall_satisfaction_snapp) NOT IN ('', 'nan') THEN trim(snapp_overall_satisfaction_snapp) END AS v_snapp_overall_satisfaction_snapp,
  CASE WHEN trim(snapp_incentive) NOT IN ('', 'nan') THEN trim(snapp_incentive) END AS v_snapp_incentive,
  CASE WHEN trim(snapp_gotmessage_text_incentive) NOT IN ('', 'nan') THEN trim(snapp_gotmessage_text_incentive) END AS v_snapp_gotmessage_text_incentive,
  CASE WHEN trim(snapp_incentive_rial_details) NOT IN ('', 'nan') THEN trim(snapp_incentive_rial_details) END AS v_snapp_incentive_rial_details,
  CASE WHEN trim(comment) NOT IN ('', 'nan') THEN trim(comment) END AS v_comment
  FROM incoming_main)
SELECT
  CASE WHEN regexp_full_match(v_recordID, '[+-]?\d+') THEN TRY_CAST(v_recordID AS BIGINT) END AS recordID,
  CASE WHEN regexp_full_match(v_datetime, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_strptime(regexp_replace(replace(v_datetime, 'T', ' '), '\.\d+$', ''), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(v_datetime, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(v_datetime, '%m/%d/%Y %H:%M') END AS datetime,
  CASE WHEN v__source_file IS NOT NULL THEN rtrim(_source_file) END AS _source_file,
  CASE WHEN (CASE WHEN regexp_full_match(v_weeknumber, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_weeknumber AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(v_weeknumber, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_weeknumber AS DOUBLE) END)) THEN TRY_CAST((CASE WHEN regexp_full_match(v_weeknumber, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_weeknumber AS DOUBLE) END) AS INTEGER) END AS weeknumber,
  CAST(NULL AS INTEGER) AS yearweek,
  CASE WHEN v_city IS NOT NULL THEN rtrim(city) END AS city,
  CASE WHEN v_gender IS NOT NULL THEN rtrim(gender) END AS gender,
  CASE WHEN v_age IS NOT NULL THEN rtrim(age) END AS age,
  CASE WHEN v_age_group IS NOT NULL THEN rtrim(age_group) END AS age_group,
  CASE WHEN v_cooperation_type IS NOT NULL THEN rtrim(cooperation_type) END AS cooperation_type,
  CASE WHEN (CASE WHEN regexp_full_match(v_active_joint, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_active_joint AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(v_active_joint, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_active_joint AS DOUBLE) END)) THEN TRY_CAST((CASE WHEN regexp_full_match(v_active_joint, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_active_joint AS DOUBLE) END) AS INTEGER) END AS active_joint,
  CASE WHEN regexp_full_match(v_snapp_ride, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_snapp_ride AS DOUBLE) END AS snapp_ride,
  CASE WHEN regexp_full_match(v_tapsi_ride, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_tapsi_ride AS DOUBLE) END AS tapsi_ride,
  CASE WHEN (CASE WHEN regexp_full_match(v_snapp_fare_satisfaction, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_snapp_fare_satisfaction AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(v_snapp_fare_satisfaction, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_snapp_fare_satisfaction AS DOUBLE) END)) THEN TRY_CAST((CASE WHEN regexp_full_match(v_snapp_fare_satisfaction, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_snapp_fare_satisfaction AS DOUBLE) END) AS INTEGER) END AS snapp_fare_satisfaction,
  CASE WHEN (CASE WHEN regexp_full_match(v_tapsi_fare_satisfaction, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_tapsi_fare_satisfaction AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(v_tapsi_fare_satisfaction, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_tapsi_fare_satisfaction AS DOUBLE) END)) THEN TRY_CAST((CASE WHEN regexp_full_match(v_tapsi_fare_satisfaction, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_tapsi_fare_satisfaction AS DOUBLE) END) AS INTEGER) END AS tapsi_fare_satisfaction,
  CASE WHEN (CASE WHEN regexp_full_match(v_snapp_overall_satisfaction_snapp, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_snapp_overall_satisfaction_snapp AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(v_snapp_overall_satisfaction_snapp, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_snapp_overall_satisfaction_snapp AS DOUBLE) END)) THEN TRY_CAST((CASE WHEN regexp_full_match(v_snapp_overall_satisfaction_snapp, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_snapp_overall_satisfaction_snapp AS DOUBLE) END) AS INTEGER) END AS snapp_overall_satisfaction_snapp,
  CASE WHEN regexp_full_match(v_snapp_incentive, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_snapp_incentive AS DOUBLE) END AS snapp_incentive,
  CASE WHEN v_snapp_gotmessage_text_incentive IS NOT NULL THEN rtrim(snapp_gotmessage_text_incentive) END AS snapp_gotmessage_text_incentive,
  CASE WHEN v_snapp_incentive_rial_details IS NOT NULL THEN rtrim(snapp_incentive_rial_details) END AS snapp_incentive_rial_details,
  CASE WHEN v_comment IS NOT NULL THEN rtrim(comment) END AS comment,
  CAST(CASE WHEN v_recordID IS NOT NULL AND (CASE WHEN regexp_full_match(v_recordID, '[+-]?\d+') THEN TRY_CAST(v_recordID AS BIGINT) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN v_datetime IS NOT NULL AND (CASE WHEN regexp_full_match(v_datetime, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_strptime(regexp_replace(replace(v_datetime, 'T', ' '), '\.\d+$', ''), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(v_datetime, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(v_datetime, '%m/%d/%Y %H:%M') END) IS NULL THEN 1 ELSE 0 END + CASE WHEN v__source_file IS NOT NULL AND (CASE WHEN v__source_file IS NOT NULL THEN rtrim(_source_file) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN v_weeknumber IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_full_match(v_weeknumber, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_weeknumber AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(v_weeknumber, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_weeknumber AS DOUBLE) END)) THEN TRY_CAST((CASE WHEN regexp_full_match(v_weeknumber, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_weeknumber AS DOUBLE) END) AS INTEGER) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN v_city IS NOT NULL AND (CASE WHEN v_city IS NOT NULL THEN rtrim(city) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN v_gender IS NOT NULL AND (CASE WHEN v_gender IS NOT NULL THEN rtrim(gender) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN v_age IS NOT NULL AND (CASE WHEN v_age IS NOT NULL THEN rtrim(age) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN v_age_group IS NOT NULL AND (CASE WHEN v_age_group IS NOT NULL THEN rtrim(age_group) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN v_cooperation_type IS NOT NULL AND (CASE WHEN v_cooperation_type IS NOT NULL THEN rtrim(cooperation_type) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN v_active_joint IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_full_match(v_active_joint, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_active_joint AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(v_active_joint, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_active_joint AS DOUBLE) END)) THEN TRY_CAST((CASE WHEN regexp_full_match(v_active_joint, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_active_joint AS DOUBLE) END) AS INTEGER) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN v_snapp_ride IS NOT NULL AND (CASE WHEN regexp_full_match(v_snapp_ride, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_snapp_ride AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN v_tapsi_ride IS NOT NULL AND (CASE WHEN regexp_full_match(v_tapsi_ride, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_tapsi_ride AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN v_snapp_fare_satisfaction IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_full_match(v_snapp_fare_satisfaction, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_snapp_fare_satisfaction AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(v_snapp_fare_satisfaction, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_snapp_fare_satisfaction AS DOUBLE) END)) THEN TRY_CAST((CASE WHEN regexp_full_match(v_snapp_fare_satisfaction, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_snapp_fare_satisfaction AS DOUBLE) END) AS INTEGER) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN v_tapsi_fare_satisfaction IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_full_match(v_tapsi_fare_satisfaction, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_tapsi_fare_satisfaction AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(v_tapsi_fare_satisfaction, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_tapsi_fare_satisfaction AS DOUBLE) END)) THEN TRY_CAST((CASE WHEN regexp_full_match(v_tapsi_fare_satisfaction, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_tapsi_fare_satisfaction AS DOUBLE) END) AS INTEGER) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN v_snapp_overall_satisfaction_snapp IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_full_match(v_snapp_overall_satisfaction_snapp, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_snapp_overall_satisfaction_snapp AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(v_snapp_overall_satisfaction_snapp, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_snapp_overall_satisfaction_snapp AS DOUBLE) END)) THEN TRY_CAST((CASE WHEN regexp_full_match(v_snapp_overall_satisfaction_snapp, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_snapp_overall_satisfaction_snapp AS DOUBLE) END) AS INTEGER) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN v_snapp_incentive IS NOT NULL AND (CASE WHEN regexp_full_match(v_snapp_incentive, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v_snapp_incentive AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN v_snapp_gotmessage_text_incentive IS NOT NULL AND (CASE WHEN v_snapp_gotmessage_text_incentive IS NOT NULL THEN rtrim(snapp_gotmessage_text_incentive) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN v_snapp_incentive_rial_details IS NOT NULL AND (CASE WHEN v_snapp_incentive_rial_details IS NOT NULL THEN rtrim(snapp_incentive_rial_details) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN v_comment IS NOT NULL AND (CASE WHEN v_comment IS NOT NULL THEN rtrim(comment) END) IS NULL THEN 1 ELSE 0 END AS INTEGER) AS bad_values
FROM t
