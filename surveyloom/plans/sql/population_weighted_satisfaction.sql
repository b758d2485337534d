-- Mean ratings per week, plain and with each city weighted by its drivers.
WITH listed AS (SELECT *, sum(population) OVER (PARTITION BY platform) AS everyone FROM (SELECT DISTINCT city, platform, population FROM city_constants)),
cells AS (SELECT yearweek, platform, metric, city, any_value(population) AS population, any_value(everyone) AS everyone, count(*) AS n, avg(rating) AS mean, sum(rating) AS total
  FROM {{parts/city_ratings}} r JOIN listed USING (city, platform) GROUP BY ALL)
SELECT yearweek, platform, metric, sum(n) AS answers, sum(total) / sum(n) AS plain_avg,
  sum(population * mean) / nullif(sum(population), 0) AS weighted_avg,
  100 * sum(population) / nullif(any_value(everyone), 0) AS covered_pct
FROM cells GROUP BY ALL
