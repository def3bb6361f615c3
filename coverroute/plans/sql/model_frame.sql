SELECT GameID, EventID, Week, OffensiveTeam, DefensiveTeam, Down, ToGo, SideOfField, StartYard,
  Shotgun, DropType, CoverageScheme, PlayerId, Route, FastMotion, SideOfCenter,
  Order_OutsideToInside, score_diff, route_category, success
FROM ({{_model_frame_full}})
