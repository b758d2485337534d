-- Profile category shares within each dimension, cities restricted to the report list.
WITH v AS (SELECT * FROM {{demographic_counts}}
           WHERE dimension <> 'city' OR category IN (SELECT rtrim(city) FROM city_order))
SELECT *, 100.0::DOUBLE * n / sum(n) OVER (PARTITION BY dimension) AS share_pct FROM v
