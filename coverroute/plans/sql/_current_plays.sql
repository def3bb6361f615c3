SELECT * FROM play_by_play WHERE GameID IS NOT NULL AND EventID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY GameID, EventID ORDER BY ChartedAt DESC NULLS LAST,
    GameID DESC NULLS LAST,
    EventID DESC NULLS LAST,
    Season DESC NULLS LAST,
    Week DESC NULLS LAST,
    OffensiveTeam DESC NULLS LAST,
    DefensiveTeam DESC NULLS LAST,
    OffTeamScoreBefore DESC NULLS LAST,
    DefTeamScoreBefore DESC NULLS LAST,
    Down DESC NULLS LAST,
    ToGo DESC NULLS LAST,
    SideOfField DESC NULLS LAST,
    StartYard DESC NULLS LAST,
    EventType DESC NULLS LAST,
    FirstDown DESC NULLS LAST,
    Touchdown DESC NULLS LAST,
    Safety DESC NULLS LAST,
    Turnover DESC NULLS LAST,
    Attempt DESC NULLS LAST,
    Completion DESC NULLS LAST,
    Spike DESC NULLS LAST,
    ThrowAway DESC NULLS LAST,
    ThrowDepth DESC NULLS LAST,
    Shotgun DESC NULLS LAST,
    DropType DESC NULLS LAST,
    CoverageScheme DESC NULLS LAST,
    PressureOnPlay DESC NULLS LAST,
    SackOnPlay DESC NULLS LAST,
    PassBreakupOnPlay DESC NULLS LAST,
    InterceptionOnPlay DESC NULLS LAST,
    FumbleByPasser DESC NULLS LAST,
    FumbleByRusher DESC NULLS LAST,
    FumbleByReceiver DESC NULLS LAST,
    OffensiveYardage DESC NULLS LAST,
    EPA DESC NULLS LAST,
    PlayDesc DESC NULLS LAST) = 1
