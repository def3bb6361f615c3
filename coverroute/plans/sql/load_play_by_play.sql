SELECT * FROM play_by_play
WHERE GameID IS NOT NULL AND EventID IS NOT NULL AND Season IS NOT NULL AND Week BETWEEN 1 AND 21
