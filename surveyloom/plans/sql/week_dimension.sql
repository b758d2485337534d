-- Distinct survey weeks of the main table with label and row count.
SELECT yearweek, CAST(yearweek // 100 AS VARCHAR) || '-' || lpad(CAST(yearweek % 100 AS VARCHAR), 2, '0') AS label,
  count(*) AS n_responses
FROM short_main WHERE yearweek IS NOT NULL GROUP BY yearweek
