WITH rc AS ({{_route_combinations}}),
ps AS (SELECT GameID, EventID, first(Season ORDER BY ChartedAt, Season) AS Season
       FROM play_by_play WHERE GameID IS NOT NULL AND EventID IS NOT NULL GROUP BY GameID, EventID),
c AS (
  SELECT ps.Season,
    rc.target_route || ' | ' || CAST(rc.Other AS VARCHAR) || ',' || CAST(rc.Short AS VARCHAR) || ','
      || CAST(rc.Vertical AS VARCHAR) || ',' || CAST(rc.Crossing AS VARCHAR) || ','
      || CAST(rc.Interior AS VARCHAR) || ',' || CAST(rc.Screen AS VARCHAR) || ','
      || CAST(rc.DoubleMove AS VARCHAR) AS combination
  FROM rc JOIN ps ON rc.GameID = ps.GameID AND rc.EventID = ps.EventID
  WHERE ps.Season IS NOT NULL),
g AS (SELECT Season, combination, count(*) AS plays FROM c GROUP BY Season, combination),
r AS (SELECT *, row_number() OVER (PARTITION BY Season ORDER BY plays DESC, combination) AS rank FROM g)
SELECT * FROM r WHERE rank <= 25
