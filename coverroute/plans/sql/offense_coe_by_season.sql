SELECT s.Season, sc.OffensiveTeam, count(*) AS targets, avg(sc.success - sc.pred) AS mean_coe,
  avg(sc.success) AS completion_rate
FROM ({{_scored}}) sc LEFT JOIN ({{_play_season}}) s ON sc.GameID = s.GameID AND sc.EventID = s.EventID
WHERE sc.success IS NOT NULL
GROUP BY s.Season, sc.OffensiveTeam
