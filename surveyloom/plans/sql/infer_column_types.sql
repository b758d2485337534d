-- Type of each upload column from its name and all of its trimmed values ('' and 'nan' ignored).
WITH u AS (UNPIVOT (SELECT * FROM incoming_main) ON COLUMNS(*) INTO NAME column_name VALUE value),
c AS (SELECT column_name, trim(value) AS v FROM u WHERE trim(value) NOT IN ('', 'nan')),
names AS (SELECT column_name FROM (DESCRIBE incoming_main)),
a AS (SELECT column_name, count(*) AS n, bool_and(regexp_full_match(v, '-?\d+')) AS i,
        bool_and(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS f FROM c GROUP BY column_name)
SELECT names.column_name,
  CASE WHEN names.column_name = 'recordID' THEN 'int' WHEN names.column_name = 'datetime' THEN 'datetime'
       WHEN coalesce(a.n, 0) = 0 THEN 'str' WHEN a.i THEN 'int' WHEN a.f THEN 'float' ELSE 'str' END AS inferred_type
FROM names LEFT JOIN a ON names.column_name = a.column_name
