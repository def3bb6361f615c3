WITH rc AS ({{_route_combinations}}), sc AS ({{_scored}}),
p AS (
  SELECT rc.*, rc.Other + rc.Short + rc.Vertical + rc.Crossing + rc.Interior + rc.Screen + rc.DoubleMove AS n_routes,
    sc.success, sc.pred
  FROM rc LEFT JOIN sc ON rc.GameID = sc.GameID AND rc.EventID = sc.EventID),
l AS (
  SELECT p.target_route, v.Supporting_Route,
    (p.success - p.pred) * (CASE v.Supporting_Route WHEN 'Other' THEN p.Other WHEN 'Short' THEN p.Short
       WHEN 'Vertical' THEN p.Vertical WHEN 'Crossing' THEN p.Crossing WHEN 'Interior' THEN p.Interior
       WHEN 'Screen' THEN p.Screen ELSE p.DoubleMove END) / p.n_routes AS share
  FROM p, (VALUES ('Other'), ('Short'), ('Vertical'), ('Crossing'), ('Interior'), ('Screen'),
                  ('DoubleMove')) v(Supporting_Route)
  WHERE p.target_route <> 'Other'),
g AS (SELECT target_route, Supporting_Route, avg(share) AS success_OE FROM l GROUP BY 1, 2)
SELECT target_route, Supporting_Route, success_OE,
  row_number() OVER (PARTITION BY target_route ORDER BY round(success_OE, 12) DESC NULLS LAST, Supporting_Route) AS rank
FROM g
