-- Type of each upload column for a new table, the rule that chose it, and how many values it would lose.
WITH u AS (UNPIVOT (SELECT * FROM incoming_main) ON COLUMNS(*) INTO NAME column_name VALUE value),
c AS (SELECT column_name, trim(value) AS v FROM u WHERE trim(value) NOT IN ('', 'nan')),
t AS (SELECT column_name, inferred_type,
        CASE WHEN column_name IN ('recordID', 'datetime') THEN 'name'
             WHEN column_name IN ('age', 'snapp_fare_satisfaction', 'tapsi_fare_satisfaction', 'snapp_overall_satisfaction_snapp') THEN 'declared'
             WHEN column_name IN ('snapp_ride', 'tapsi_ride', 'snapp_incentive', 'weeknumber', 'active_joint', '_source_file', 'age_group', 'cooperation_type') THEN 'built_in'
             ELSE 'values' END AS chosen_by FROM {{infer_column_types}}),
r AS (SELECT column_name, chosen_by,
        CASE WHEN chosen_by IN ('name', 'values') THEN inferred_type WHEN chosen_by = 'declared' OR column_name IN ('weeknumber', 'active_joint') THEN 'int'
             WHEN column_name IN ('snapp_ride', 'tapsi_ride', 'snapp_incentive') THEN 'float' ELSE 'str' END AS resolved_type FROM t),
p AS (SELECT r.*, c.v, CASE WHEN regexp_full_match(c.v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(c.v AS DOUBLE) END AS d
      FROM r LEFT JOIN c ON r.column_name = c.column_name)
SELECT column_name, resolved_type, chosen_by, count(v) AS filled,
  count(*) FILTER (WHERE v IS NOT NULL AND CASE
    WHEN column_name = 'recordID' THEN NOT regexp_full_match(v, '[+-]?\d+') OR TRY_CAST(v AS BIGINT) IS NULL
    WHEN resolved_type = 'int' THEN d IS NULL OR d <> floor(d) OR TRY_CAST(d AS INTEGER) IS NULL
    WHEN resolved_type = 'float' THEN d IS NULL
    WHEN resolved_type = 'datetime' THEN coalesce(
      CASE WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN TRY_CAST(v AS TIMESTAMP) END,
      CASE WHEN regexp_full_match(v, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN TRY_STRPTIME(v, '%m/%d/%Y %H:%M') END) IS NULL
    ELSE false END) AS lost
FROM p GROUP BY column_name, resolved_type, chosen_by
