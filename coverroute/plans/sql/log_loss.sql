WITH sc AS ({{_scored}}),
l AS (
  SELECT CASE WHEN success IS NOT NULL AND pred IS NOT NULL THEN
    -(success * ln(least(greatest(pred, 1e-15), 1 - 1e-15))
      + (1 - success) * ln(1 - least(greatest(pred, 1e-15), 1 - 1e-15))) END AS loss
  FROM sc)
SELECT avg(loss) AS log_loss, count(loss) AS rows FROM l
