WITH r AS (
  SELECT pt.Season, pt.OffensiveTeam,
    CAST(s.Route = 'Blocking' AND coalesce(s.OnFieldPosition IN ('WR', 'SWR'), false) AS INTEGER) AS wr_blocker,
    CAST(s.Route = 'Run Fake' AS INTEGER) AS run_fake
  FROM skill_position_players s JOIN ({{_play_first_team}}) pt
    ON s.GameID = pt.GameID AND s.EventID = pt.EventID
  WHERE s.Route IS NOT NULL)
SELECT Season, OffensiveTeam, count(*) AS rows, avg(wr_blocker) AS wr_block_share,
  avg(run_fake) AS run_fake_share
FROM r GROUP BY Season, OffensiveTeam
