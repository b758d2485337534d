-- City by week matrix of the mean home fare rating.
PIVOT (SELECT city, yearweek, snapp_fare_avg FROM {{satisfaction_by_city_week}}) ON yearweek USING avg(snapp_fare_avg) GROUP BY city
