-- What one upload batch adds to the stored response table.
WITH p AS (SELECT * FROM {{parts/prepared_upload}}),
s AS (SELECT DISTINCT recordID FROM short_main),
n AS (SELECT * FROM p WHERE recordID IS NOT NULL AND recordID NOT IN (SELECT recordID FROM s))
SELECT (SELECT count(*) FROM s) AS stored_ids, (SELECT count(*) FROM p) AS batch_rows,
  (SELECT count(*) FROM p WHERE recordID IS NULL) AS bad_ids, (SELECT count(DISTINCT recordID) FROM n) AS new_ids,
  (SELECT count(*) FROM n) AS new_rows, (SELECT count(*) FROM n WHERE yearweek IS NOT NULL) AS week_keys_filled,
  (SELECT count(*) FROM short_main) + (SELECT count(*) FROM n) AS final_rows
