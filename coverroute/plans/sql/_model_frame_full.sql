WITH p AS (
  SELECT * FROM play_by_play
  WHERE Attempt <> 'NULL' AND FumbleByPasser <> '1' AND FumbleByRusher <> '1'),
t AS (SELECT * FROM skill_position_players WHERE Target = 1),
j AS (
  SELECT p.GameID, p.EventID, p.Week, p.OffensiveTeam, p.DefensiveTeam, p.Down, p.ToGo,
    p.SideOfField, p.StartYard, p.Shotgun, p.DropType, p.CoverageScheme, p.EPA,
    t.PlayerId, t.Route, t.FastMotion, t.SideOfCenter, t.Order_OutsideToInside,
    p.OffTeamScoreBefore - p.DefTeamScoreBefore AS score_diff
  FROM p JOIN t ON p.GameID = t.GameID AND p.EventID = t.EventID),
c AS (
  SELECT * FROM j
  WHERE GameID IS NOT NULL AND EventID IS NOT NULL AND Week IS NOT NULL
    AND OffensiveTeam IS NOT NULL AND DefensiveTeam IS NOT NULL AND Down IS NOT NULL
    AND ToGo IS NOT NULL AND SideOfField IS NOT NULL AND StartYard IS NOT NULL
    AND Shotgun IS NOT NULL AND DropType IS NOT NULL AND CoverageScheme IS NOT NULL
    AND PlayerId IS NOT NULL AND Route IS NOT NULL AND FastMotion IS NOT NULL
    AND SideOfCenter IS NOT NULL AND Order_OutsideToInside IS NOT NULL
    AND score_diff IS NOT NULL AND EPA IS NOT NULL
    AND Route <> 'Pick'),
s AS (
  SELECT GameID, EventID,
    CASE WHEN count(Reception) = count(*) THEN max(Reception) END AS success
  FROM skill_position_players GROUP BY GameID, EventID)
SELECT c.GameID, c.EventID, c.Week, c.OffensiveTeam, c.DefensiveTeam, c.Down, c.ToGo,
  c.SideOfField, c.StartYard, c.Shotgun,
  CASE WHEN c.DropType = 'RPO Move' THEN 'RPO'
       WHEN c.DropType IN ('Designed Rollout Left', 'Designed Rollout Right') THEN 'Designed Rollout'
       ELSE c.DropType END AS DropType,
  c.CoverageScheme, c.PlayerId, c.Route, c.FastMotion,
  CASE WHEN c.SideOfCenter = 'NULL' THEN 'C' ELSE c.SideOfCenter END AS SideOfCenter,
  CASE WHEN c.Order_OutsideToInside = 'NULL' THEN '0' ELSE c.Order_OutsideToInside END AS Order_OutsideToInside,
  c.score_diff, {{route_case:Double Move}} AS route_category, s.success, c.EPA
FROM c LEFT JOIN s ON c.GameID = s.GameID AND c.EventID = s.EventID
