WITH g AS (
  SELECT Down, route_category, count(*) AS targets, avg(success) AS completion_rate
  FROM ({{_model_frame_full}}) GROUP BY Down, route_category)
SELECT Down, route_category, targets, targets / sum(targets) OVER (PARTITION BY Down) AS share,
  completion_rate
FROM g
