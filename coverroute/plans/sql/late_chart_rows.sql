WITH d AS (
  SELECT g.Season, g.Week, (epoch_us(p.ChartedAt) - epoch_us(g.GameDate)) / 3600000000.0 AS delay
  FROM play_by_play p JOIN game_info g ON p.GameID = g.GameID),
o AS (
  SELECT *, row_number() OVER (PARTITION BY Season, Week ORDER BY delay) AS rn,
    count(*) OVER (PARTITION BY Season, Week) AS cnt
  FROM d)
SELECT Season, Week, count(*) AS rows, count_if(delay > 168) AS late_rows, max(delay) AS max_delay_hours,
  max(CASE WHEN rn = CAST(ceil(cnt / 2.0) AS BIGINT) THEN delay END) AS median_delay_hours
FROM o GROUP BY Season, Week
