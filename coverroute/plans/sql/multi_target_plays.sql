WITH t AS (SELECT DISTINCT * FROM skill_position_players WHERE Target = 1)
SELECT GameID, EventID, count(*) AS targets, list_sort(list_distinct(list(PlayerId))) AS players
FROM t GROUP BY GameID, EventID HAVING count(*) >= 2
