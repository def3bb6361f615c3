WITH sc AS ({{_scored}}),
g AS (
  SELECT CoverageScheme, route_category,
    CASE WHEN count(success - pred) = count(*) THEN avg(success - pred) END AS mean_success_OE,
    count(*) AS n,
    CASE WHEN count(success - pred) = count(*) THEN stddev_samp(success - pred) END AS sd_success_OE
  FROM sc GROUP BY CoverageScheme, route_category HAVING count(*) >= 20),
l AS (
  SELECT *, mean_success_OE - 1.96 * sd_success_OE AS low, mean_success_OE + 1.96 * sd_success_OE AS high,
    coalesce(CoverageScheme, 'NA') || ' : ' || coalesce(route_category, 'NA') AS combo
  FROM g)
SELECT CoverageScheme, route_category, mean_success_OE, n, sd_success_OE, low, high, combo,
  row_number() OVER (ORDER BY round(mean_success_OE, 12) DESC NULLS LAST, combo) AS rank
FROM l
