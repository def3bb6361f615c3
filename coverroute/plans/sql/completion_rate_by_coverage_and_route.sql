WITH g AS (
  SELECT CoverageScheme, route_category, count(*) AS n, count_if(success = 1) AS completions,
    count(success) AS known
  FROM ({{_model_frame_full}}) GROUP BY CoverageScheme, route_category)
SELECT CoverageScheme, route_category, n, completions,
  CASE WHEN known > 0 THEN completions / known END AS completion_rate,
  n / sum(n) OVER (PARTITION BY CoverageScheme) AS share_of_coverage
FROM g
