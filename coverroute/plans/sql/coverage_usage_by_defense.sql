WITH g AS (
  SELECT Season, DefensiveTeam, CoverageScheme, count(*) AS plays
  FROM play_by_play WHERE Attempt <> 'NULL' GROUP BY Season, DefensiveTeam, CoverageScheme)
SELECT *, plays / sum(plays) OVER (PARTITION BY Season, DefensiveTeam) AS share FROM g
