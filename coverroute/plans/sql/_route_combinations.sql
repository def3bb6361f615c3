WITH r AS ({{_clean_routes}}),
s AS (
  SELECT GameID, EventID,
    count_if(route_category = 'Other') AS Other, count_if(route_category = 'Short') AS Short,
    count_if(route_category = 'Vertical') AS Vertical, count_if(route_category = 'Crossing') AS Crossing,
    count_if(route_category = 'Interior') AS Interior, count_if(route_category = 'Screen') AS Screen,
    count_if(route_category = 'DoubleMove') AS DoubleMove
  FROM r WHERE Target = 0 GROUP BY GameID, EventID),
t AS (SELECT GameID, EventID, route_category AS target_route FROM r WHERE Target = 1)
SELECT s.GameID, s.EventID, t.target_route, s.Other, s.Short, s.Vertical, s.Crossing,
  s.Interior, s.Screen, s.DoubleMove
FROM s JOIN t ON s.GameID = t.GameID AND s.EventID = t.EventID
WHERE s.Other <> 6
