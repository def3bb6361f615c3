WITH g AS (
  SELECT CoverageScheme, route_category, count(*) AS n, avg(EPA) AS mean_epa,
    stddev_samp(EPA) AS sd_epa
  FROM ({{_model_frame_full}}) GROUP BY CoverageScheme, route_category HAVING count(*) >= 20)
SELECT *, row_number() OVER (PARTITION BY CoverageScheme ORDER BY round(mean_epa, 12) DESC, route_category) AS rank
FROM g
