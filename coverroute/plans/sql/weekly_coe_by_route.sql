WITH g AS (
  SELECT s.Season, sc.Week, sc.route_category, count(*) AS targets,
    avg(sc.success - sc.pred) AS mean_coe, sum(sc.success - sc.pred) AS total
  FROM ({{_scored}}) sc LEFT JOIN ({{_play_season}}) s ON sc.GameID = s.GameID AND sc.EventID = s.EventID
  WHERE sc.success IS NOT NULL
  GROUP BY s.Season, sc.Week, sc.route_category)
SELECT Season, Week, route_category, targets, mean_coe,
  sum(total) OVER (PARTITION BY Season, route_category ORDER BY Week
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_coe
FROM g
