"""Means per subject and situation, shrunk towards the subject's overall mean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverroute.session import materialize

def shrunk_means(df: DataFrame, subject: str, situation: str, value: str) -> DataFrame:
    """One row per subject and situation: ``n``, ``mean``, the subject's ``overall`` mean over all
    situations, and ``shrunk``, an empirical-Bayes estimate between the two.

    The spread of single values (``within``) and that of true means around their subject's mean
    (``between``) are estimated from all rows by the method of moments; few values or a small spread
    between situations pull a mean towards the subject's. Cells carry sums and sums of squares, so rows
    are shuffled once and combined before.
    """
    v = F.col(value)
    cells = df.groupBy(subject, situation).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.coalesce(F.var_pop(v) * F.count(v), F.lit(0.0)).alias("squares"))
    overall = cells.groupBy(subject).agg(F.sum("n").alias("all"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("overall"))
    cells = materialize(cells.join(overall, subject))
    n, apart = F.col("n"), F.col("mean") - F.col("overall")
    t = cells.agg(F.sum("squares").alias("squares"), F.sum(n).alias("N"), F.count(F.lit(1)).alias("K"),
                  F.count_distinct(subject).alias("R"), F.sum(n * apart * apart).alias("spread"),
                  F.sum(n * n / F.col("all")).alias("own")).first()
    free = t["N"] - t["K"] if t["N"] else 0
    within = t["squares"] / free if free else None
    between = 0.0
    if within is not None and t["N"] > t["own"]:
        between = max(0.0, (t["spread"] - (t["K"] - t["R"]) * within) / (t["N"] - t["own"]))
    weight = F.lit(between) / (between + within / n) if between else F.lit(0.0)
    return cells.select(subject, situation, "n", "mean", "overall", (F.col("overall") + apart * weight).alias("shrunk"))
