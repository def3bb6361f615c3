WITH ok AS (
  SELECT * FROM game_info
  WHERE GameID IS NOT NULL AND Season IS NOT NULL AND Week BETWEEN 1 AND 21
    AND NOT coalesce(HomeTeam = AwayTeam, false)),
d AS (SELECT DISTINCT * FROM ok)
SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY GameID) = 1
