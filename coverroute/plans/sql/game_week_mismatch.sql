WITH k AS (SELECT DISTINCT GameID, EventID, Season, Week FROM play_by_play)
SELECT k.GameID, k.EventID, k.Season, k.Week, g.Season AS game_season, g.Week AS game_week
FROM k LEFT JOIN game_info g ON k.GameID = g.GameID
WHERE NOT (coalesce(k.Season = g.Season, false) AND coalesce(k.Week = g.Week, false))
