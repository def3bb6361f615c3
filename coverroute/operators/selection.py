"""Exact order statistics per group without gathering a group into one task.

``lower_quantile_exact`` finds, per group, the value at position ``ceil(q * n)`` of the
ascending order by repeated bucket counting (a distributed radix select): every pass is one
aggregation of counts per (group, bucket) with map-side combining, and narrows each group's
candidate range by a factor of ``buckets``. A group may be as large as the whole table; only
bucket counts are shuffled. Works on integral values (for example microseconds).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _width(buckets: int):
    span = F.col("_hi") - F.col("_lo") + F.lit(1)
    return F.greatest(F.ceil(span / F.lit(buckets)), F.lit(1)).cast("long")


def lower_quantile_exact(df: DataFrame, keys: Sequence[str], value: str, q: float,
                         name: str, buckets: int = 4096, max_passes: int = 12) -> DataFrame:
    """Per group: the value at rank ``ceil(q * n)`` (1-based) of ``value`` (an integral
    column, nulls ignored). Returns the keys and ``name``."""
    keys = list(keys)
    data = df.select(*keys, F.col(value).cast("long").alias("_v")).filter(F.col("_v").isNotNull())
    # State per group: candidate range [_lo, _hi], rank _k wanted, rows _below the range.
    state = (data.groupBy(*keys)
             .agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
                  F.count(F.lit(1)).alias("_n"))
             .withColumn("_k", F.greatest(F.ceil(F.lit(q) * F.col("_n")), F.lit(1)).cast("long"))
             .withColumn("_below", F.lit(0).cast("long"))
             .cache())
    for _ in range(max_passes):
        if state.filter(F.col("_lo") < F.col("_hi")).limit(1).count() == 0:
            break
        ranges = state.select(*keys, "_lo", "_hi", _width(buckets).alias("_w"))
        counts = (data.join(ranges, keys, "inner")
                  .filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
                  .withColumn("_b", F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("long"))
                  .groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c")))
        running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
        first = Window.partitionBy(*keys).orderBy("_b")
        located = (counts.join(state, keys, "inner")
                   .withColumn("_cum", F.sum("_c").over(running) + F.col("_below"))
                   .filter(F.col("_cum") >= F.col("_k"))
                   .withColumn("_first", F.row_number().over(first))
                   .filter(F.col("_first") == 1))
        w = _width(buckets)
        new_state = located.select(
            *keys,
            (F.col("_lo") + F.col("_b") * w).alias("_nlo"),
            F.least(F.col("_lo") + (F.col("_b") + 1) * w - 1, F.col("_hi")).alias("_nhi"),
            "_n", "_k", (F.col("_cum") - F.col("_c")).alias("_nbelow"),
        ).select(*keys, F.col("_nlo").alias("_lo"), F.col("_nhi").alias("_hi"), "_n", "_k",
                 F.col("_nbelow").alias("_below")).cache()
        new_state.count()
        state.unpersist()
        state = new_state
    return state.select(*keys, F.col("_lo").alias(name))
