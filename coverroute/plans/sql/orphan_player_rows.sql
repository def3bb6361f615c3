SELECT 'players' AS source, s.GameID, s.EventID, s.PlayerId
FROM skill_position_players s
WHERE NOT EXISTS (SELECT 1 FROM play_by_play p WHERE p.GameID = s.GameID AND p.EventID = s.EventID)
UNION ALL
SELECT 'points' AS source, t.GameID, CAST(NULL AS BIGINT) AS EventID, t.PlayerId
FROM player_total_points t
WHERE NOT EXISTS (SELECT 1 FROM skill_position_players s WHERE s.GameID = t.GameID AND s.PlayerId = t.PlayerId)
