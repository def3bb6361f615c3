WITH mf AS ({{_model_frame_full}})
SELECT avg(-(success * ln(0.67) + (1 - success) * ln(0.33))) AS log_loss, count(*) AS rows,
  avg(success) AS mean_success
FROM mf WHERE success IS NOT NULL
