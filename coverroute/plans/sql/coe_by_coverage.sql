WITH sc AS ({{_scored}}),
g AS (
  SELECT CoverageScheme, route_category,
    CASE WHEN count(success - pred) = count(*) THEN avg(success - pred) END AS mean_success_OE,
    count(*) AS n,
    CASE WHEN count(success - pred) = count(*) THEN stddev_samp(success - pred) END AS sd_success_OE
  FROM sc GROUP BY CoverageScheme, route_category HAVING count(*) >= 20)
SELECT CoverageScheme, route_category, mean_success_OE, n, sd_success_OE,
  mean_success_OE - sd_success_OE AS low, mean_success_OE + sd_success_OE AS high,
  row_number() OVER (PARTITION BY CoverageScheme
                     ORDER BY round(mean_success_OE, 12) DESC NULLS LAST, route_category) AS rank
FROM g
