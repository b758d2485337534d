-- Week key trusting the survey week number, with the year fixed at the new-year boundary.
SELECT recordID,
  CAST((CASE WHEN weeknumber >= 52 AND month(datetime) = 1 THEN year(datetime) - 1
             WHEN weeknumber = 1 AND month(datetime) = 12 THEN year(datetime) + 1
             ELSE year(datetime) END % 100) * 100 + weeknumber AS INTEGER) AS yearweek
FROM short_main
