WITH g AS (
  SELECT DefensiveTeam, CoverageScheme, count(*) AS n, avg(success - pred) AS coe_allowed
  FROM ({{_scored}}) WHERE success IS NOT NULL
  GROUP BY DefensiveTeam, CoverageScheme HAVING count(*) >= 20)
SELECT *, row_number() OVER (PARTITION BY DefensiveTeam ORDER BY round(coe_allowed, 12), CoverageScheme) AS rank
FROM g
