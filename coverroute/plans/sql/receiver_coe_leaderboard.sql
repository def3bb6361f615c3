WITH g AS (
  SELECT PlayerId, count(*) AS targets, sum(success) AS completions,
    avg(success - pred) AS coe_per_target, sum(success - pred) AS coe_total
  FROM ({{_scored}}) WHERE success IS NOT NULL AND PlayerId <> 4000000000
  GROUP BY PlayerId HAVING count(*) >= 20)
SELECT *, row_number() OVER (ORDER BY round(coe_per_target, 12) DESC, PlayerId) AS rank FROM g
