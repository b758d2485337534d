-- What each city adds to the change of a national mean rating since the last week with answers.
WITH r AS (SELECT * FROM {{parts/city_ratings}}),
c AS (SELECT yearweek, platform, metric, city, count(*) AS n, avg(rating) AS m FROM r GROUP BY ALL),
t AS (SELECT yearweek, platform, metric, count(*) AS n, avg(rating) AS m FROM r GROUP BY ALL),
w AS (SELECT a.*, b.yearweek AS prev, b.n AS pn, b.m AS pm FROM t a ASOF JOIN t b ON a.platform = b.platform AND a.metric = b.metric AND a.yearweek > b.yearweek),
k AS (SELECT DISTINCT w.*, c.city FROM w JOIN c ON c.platform = w.platform AND c.metric = w.metric AND c.yearweek IN (w.yearweek, w.prev)),
x AS (SELECT k.yearweek, k.platform, k.metric, k.city, coalesce(now.n, 0) AS answers, coalesce(old.n, 0) AS prev_answers, k.m AS total, k.pm AS prev_total,
    coalesce(now.n, 0) / k.n AS share, coalesce(old.n, 0) / k.pn AS prev_share, coalesce(now.m, old.m) AS mean, coalesce(old.m, now.m) AS prev_mean
  FROM k LEFT JOIN c now ON now.yearweek = k.yearweek AND now.platform = k.platform AND now.metric = k.metric AND now.city = k.city
  LEFT JOIN c old ON old.yearweek = k.prev AND old.platform = k.platform AND old.metric = k.metric AND old.city = k.city)
SELECT yearweek, platform, metric, city, answers, prev_answers, total - prev_total AS change, (share + prev_share) / 2 * (mean - prev_mean) AS rating_effect,
  (share - prev_share) * (mean + prev_mean - total - prev_total) / 2 AS mix_effect
FROM x
