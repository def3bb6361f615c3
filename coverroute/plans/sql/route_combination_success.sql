WITH rc AS ({{_route_combinations}}),
sc AS (SELECT GameID, EventID, success, pred FROM ({{_scored}}) WHERE success IS NOT NULL),
c AS (
  SELECT rc.target_route || ' | ' || CAST(rc.Other AS VARCHAR) || ',' || CAST(rc.Short AS VARCHAR) || ','
      || CAST(rc.Vertical AS VARCHAR) || ',' || CAST(rc.Crossing AS VARCHAR) || ','
      || CAST(rc.Interior AS VARCHAR) || ',' || CAST(rc.Screen AS VARCHAR) || ','
      || CAST(rc.DoubleMove AS VARCHAR) AS combination, sc.success, sc.pred
  FROM rc JOIN sc ON rc.GameID = sc.GameID AND rc.EventID = sc.EventID),
g AS (SELECT combination, count(*) AS n, avg(success) AS completion_rate,
        avg(success - pred) AS mean_coe
      FROM c GROUP BY combination HAVING count(*) >= 30)
SELECT *, row_number() OVER (ORDER BY round(mean_coe, 12) DESC, combination) AS rank FROM g
