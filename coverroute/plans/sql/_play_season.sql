SELECT GameID, EventID, min(Season) AS Season FROM play_by_play GROUP BY GameID, EventID
