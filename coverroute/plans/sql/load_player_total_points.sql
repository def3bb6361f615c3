WITH d AS (SELECT DISTINCT * FROM player_total_points WHERE GameID IS NOT NULL AND PlayerId IS NOT NULL)
SELECT * FROM d
QUALIFY count(*) OVER (PARTITION BY GameID, PlayerId) = 1
