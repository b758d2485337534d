-- Weekly ride shares per listed city with the city's all-time rides.
WITH v AS (SELECT * FROM {{ride_share_by_city_week}} WHERE city IN (SELECT rtrim(city) FROM city_order))
SELECT city, yearweek, snapp_share_pct, tapsi_share_pct, sum(total_rides) OVER (PARTITION BY city) AS city_total_rides FROM v
