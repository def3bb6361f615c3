WITH pts AS (SELECT DISTINCT * FROM player_total_points),
j AS (SELECT pts.*, g.Season FROM pts JOIN game_info g ON pts.GameID = g.GameID),
a AS (SELECT Season, PlayerId, coalesce(sum(TotalPoints), 0.0) AS total_points,
        count(DISTINCT GameID) AS games
      FROM j GROUP BY Season, PlayerId),
r AS (SELECT *, row_number() OVER (PARTITION BY Season ORDER BY round(total_points, 12) DESC, PlayerId) AS rank FROM a)
SELECT * FROM r WHERE rank <= 10
