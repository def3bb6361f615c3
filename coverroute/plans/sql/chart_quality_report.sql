WITH pd AS (SELECT DISTINCT * FROM play_by_play),
sd AS (SELECT DISTINCT * FROM skill_position_players),
rc AS (
  SELECT GameID, EventID, count_if(route_category = 'Other') AS Other
  FROM ({{_clean_routes}}) WHERE Target = 0 GROUP BY GameID, EventID),
tp AS (SELECT DISTINCT GameID, EventID FROM ({{_clean_routes}}) WHERE Target = 1)
SELECT 'pbp_rows' AS "check", (SELECT count(*) FROM play_by_play) AS value
UNION ALL SELECT 'pbp_exact_repeats', (SELECT count(*) FROM play_by_play) - (SELECT count(*) FROM pd)
UNION ALL SELECT 'pbp_plays', (SELECT count(*) FROM (SELECT DISTINCT GameID, EventID FROM play_by_play))
UNION ALL SELECT 'pbp_corrected_plays', (SELECT count(*) FROM (SELECT GameID, EventID FROM pd GROUP BY 1, 2 HAVING count(*) >= 2))
UNION ALL SELECT 'null_epa', (SELECT count(*) FROM play_by_play WHERE EPA IS NULL)
UNION ALL SELECT 'week_outside_1_17', (SELECT count(*) FROM play_by_play WHERE NOT coalesce(Week BETWEEN 1 AND 17, false))
UNION ALL SELECT 'spp_rows', (SELECT count(*) FROM skill_position_players)
UNION ALL SELECT 'spp_exact_repeats', (SELECT count(*) FROM skill_position_players) - (SELECT count(*) FROM sd)
UNION ALL SELECT 'null_route', (SELECT count(*) FROM skill_position_players WHERE Route IS NULL)
UNION ALL SELECT 'route_text_null', (SELECT count(*) FROM skill_position_players WHERE Route = 'NULL')
UNION ALL SELECT 'route_unbinned', (SELECT count(*) FROM skill_position_players
  WHERE Route IS NOT NULL AND Route NOT IN ({{taxonomy_list}}, 'Blocking', 'Run Fake', 'Pick', 'NULL'))
UNION ALL SELECT 'pass_plays_no_target', (SELECT count(*) FROM (SELECT DISTINCT GameID, EventID FROM play_by_play p
  WHERE Attempt = '1' AND NOT EXISTS (SELECT 1 FROM skill_position_players s
    WHERE s.GameID = p.GameID AND s.EventID = p.EventID AND s.Target = 1)))
UNION ALL SELECT 'plays_two_targets', (SELECT count(*) FROM (SELECT GameID, EventID FROM sd WHERE Target = 1
  GROUP BY 1, 2 HAVING count(*) >= 2))
UNION ALL SELECT 'other_six', (SELECT count(*) FROM rc WHERE Other = 6
  AND EXISTS (SELECT 1 FROM tp WHERE tp.GameID = rc.GameID AND tp.EventID = rc.EventID))
UNION ALL SELECT 'placeholder_player_rows', (SELECT count(*) FROM skill_position_players WHERE PlayerId = 4000000000)
