WITH t AS (
  SELECT g.Season, mf.PlayerId, count(*) AS targets
  FROM ({{_model_frame_full}}) mf JOIN game_info g ON mf.GameID = g.GameID
  WHERE mf.PlayerId <> 4000000000 GROUP BY g.Season, mf.PlayerId),
p AS (
  SELECT g.Season, pts.PlayerId, sum(pts.TotalPoints) AS pts
  FROM (SELECT DISTINCT * FROM player_total_points) pts JOIN game_info g ON pts.GameID = g.GameID
  GROUP BY g.Season, pts.PlayerId)
SELECT t.Season, t.PlayerId, coalesce(p.pts, 0.0) AS total_points, t.targets,
  coalesce(p.pts, 0.0) / t.targets AS points_per_target
FROM t LEFT JOIN p ON t.Season = p.Season AND t.PlayerId = p.PlayerId
