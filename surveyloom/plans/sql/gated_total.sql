-- Weekly sums of respondents, rides and home rides across cities, without a gate.
SELECT yearweek, CAST(sum(n) AS BIGINT) AS n_sum, sum(total) AS total_sum, sum(snapp_rides) AS snapp_rides_sum
FROM {{ride_share_segments}} GROUP BY yearweek
