-- Weekly city overview restricted to the report's city list, with the list position.
SELECT v.city, o.sort_order, v.yearweek, v.weeknumber, v.E_n, v.joint_pct
FROM {{cities_overview}} v JOIN (SELECT DISTINCT rtrim(city) AS city, sort_order FROM city_order) o ON v.city = o.city
