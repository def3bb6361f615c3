SELECT GameID, EventID,
  first(Season ORDER BY ChartedAt, OffensiveTeam, Season) AS Season,
  first(OffensiveTeam ORDER BY ChartedAt, OffensiveTeam, Season) AS OffensiveTeam
FROM play_by_play WHERE GameID IS NOT NULL AND EventID IS NOT NULL
GROUP BY GameID, EventID
