WITH c AS ({{_current_plays}})
SELECT Season, count_if(Attempt = '1') AS attempts,
  count_if(Attempt = '1' AND Completion = '1') AS completions, count_if(Attempt = '0') AS sacks,
  CASE WHEN count_if(Attempt = '1') > 0
       THEN count_if(Attempt = '1' AND Completion = '1') / count_if(Attempt = '1') END AS completion_rate,
  avg(CASE WHEN Attempt IN ('1', '0') THEN EPA END) AS mean_epa
FROM c GROUP BY Season
