SELECT * FROM skill_position_players s
WHERE s.GameID IS NOT NULL AND s.EventID IS NOT NULL
  AND EXISTS (SELECT 1 FROM play_by_play p WHERE p.GameID = s.GameID AND p.EventID = s.EventID)
  AND (s.Target IS NULL OR s.Target IN (0, 1)) AND (s.Reception IS NULL OR s.Reception IN (0, 1))
