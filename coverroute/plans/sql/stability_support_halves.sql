WITH rc AS ({{_route_combinations}}), sc AS ({{_scored}}),
p AS (
  SELECT rc.*, rc.Other + rc.Short + rc.Vertical + rc.Crossing + rc.Interior + rc.Screen + rc.DoubleMove AS n_routes,
    o.success, o.pred, w.Week
  FROM rc
  JOIN (SELECT GameID, EventID, success, pred FROM sc) o ON rc.GameID = o.GameID AND rc.EventID = o.EventID
  JOIN (SELECT GameID, EventID, Week FROM sc) w ON rc.GameID = w.GameID AND rc.EventID = w.EventID),
l AS (
  SELECT p.target_route, v.Supporting_Route, p.Week,
    (p.success - p.pred) * (CASE v.Supporting_Route WHEN 'Other' THEN p.Other WHEN 'Short' THEN p.Short
       WHEN 'Vertical' THEN p.Vertical WHEN 'Crossing' THEN p.Crossing WHEN 'Interior' THEN p.Interior
       WHEN 'Screen' THEN p.Screen ELSE p.DoubleMove END) / p.n_routes AS share
  FROM p, (VALUES ('Other'), ('Short'), ('Vertical'), ('Crossing'), ('Interior'), ('Screen'),
                  ('DoubleMove')) v(Supporting_Route)),
h1 AS (SELECT target_route, Supporting_Route,
         CASE WHEN count(share) = count(*) THEN avg(share) END AS m, count(*) AS c
       FROM l WHERE Week IN (1,2,3,4,5,6,7,8,9) GROUP BY 1, 2),
h2 AS (SELECT target_route, Supporting_Route,
         CASE WHEN count(share) = count(*) THEN avg(share) END AS m, count(*) AS c
       FROM l WHERE Week IN (10,11,12,13,14,15,16,17) GROUP BY 1, 2),
pr AS (SELECT h1.target_route, h1.Supporting_Route, h1.m AS early_weeks, h2.m AS end_weeks, h1.c + h2.c AS n
       FROM h1 JOIN h2 ON h1.target_route = h2.target_route AND h1.Supporting_Route = h2.Supporting_Route
       WHERE h1.m IS NOT NULL AND h2.m IS NOT NULL AND h1.c + h2.c > 20)
SELECT target_route, Supporting_Route, early_weeks, end_weeks, n,
  round_even(power(regr_sxy(end_weeks, early_weeks) OVER ()
    / NULLIF(sqrt(regr_sxx(end_weeks, early_weeks) OVER () * regr_syy(end_weeks, early_weeks) OVER ()), 0), 2), 3) AS r_squared
FROM pr
