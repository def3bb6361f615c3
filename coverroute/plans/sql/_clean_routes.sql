SELECT GameID, EventID, PlayerId, OnFieldPosition, Route, Target, Reception,
  CAST(Route = 'Run Fake' AS INTEGER) AS run_fake,
  CAST(Route = 'Blocking' AND coalesce(OnFieldPosition IN ('WR', 'SWR'), false) AS INTEGER) AS wr_blocker,
  {{route_case:DoubleMove}} AS route_category
FROM skill_position_players
WHERE NOT coalesce(Route IN ('Blocking', 'Run Fake'), false)
