WITH sc AS ({{_scored}}),
x AS (SELECT CoverageScheme, route_category, Week, success - pred AS coe FROM sc
      WHERE CoverageScheme IS NOT NULL AND route_category IS NOT NULL),
h1 AS (SELECT CoverageScheme, route_category,
         CASE WHEN count(coe) = count(*) THEN avg(coe) END AS m, count(*) AS c
       FROM x WHERE Week IN (1,2,3,4,5,6,7,8,9) GROUP BY 1, 2),
h2 AS (SELECT CoverageScheme, route_category,
         CASE WHEN count(coe) = count(*) THEN avg(coe) END AS m, count(*) AS c
       FROM x WHERE Week IN (10,11,12,13,14,15,16,17) GROUP BY 1, 2),
pr AS (SELECT h1.CoverageScheme, h1.route_category, h1.m AS early_weeks, h2.m AS end_weeks, h1.c + h2.c AS n
       FROM h1 JOIN h2 ON h1.CoverageScheme = h2.CoverageScheme AND h1.route_category = h2.route_category
       WHERE h1.m IS NOT NULL AND h2.m IS NOT NULL AND h1.c + h2.c > 20)
SELECT CoverageScheme, route_category, early_weeks, end_weeks, n,
  round_even(power(regr_sxy(end_weeks, early_weeks) OVER ()
    / NULLIF(sqrt(regr_sxx(end_weeks, early_weeks) OVER () * regr_syy(end_weeks, early_weeks) OVER ()), 0), 2), 3) AS r_squared
FROM pr
