"""Aggregate metrics: completions-over-expected summaries, ranks, log-loss.

Ranks are computed on aggregated rows only. A rank over the whole result (no partition
columns) is applied to tables whose row count is bounded by fixed vocabularies (coverages times
route categories, for instance); ``with_global_rank`` serves tables that grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverroute.functions.columns import binary_log_loss, strict_mean, strict_stddev
from coverroute.session import materialize


def coe_summary(df: DataFrame, keys: Sequence[str], coe: str, band_k: float,
                min_n: int | None = None, mean_name: str = "mean_success_OE",
                sd_name: str = "sd_success_OE") -> DataFrame:
    """Per group: strict mean and sample SD of ``coe``, row count ``n`` and the band
    ``mean -/+ band_k * sd`` (a spread band, not a standard error). Groups with fewer than
    ``min_n`` rows are left out."""
    out = (df.groupBy(*keys)
           .agg(strict_mean(coe).alias(mean_name),
                F.count(F.lit(1)).alias("n"),
                strict_stddev(coe).alias(sd_name)))
    if min_n is not None:
        out = out.filter(F.col("n") >= F.lit(min_n))
    mean, sd = F.col(mean_name), F.col(sd_name)
    return out.withColumns({"low": mean - F.lit(band_k) * sd, "high": mean + F.lit(band_k) * sd})


def ranked_value(metric: str) -> Column:
    """A metric as ranks compare it, to 12 decimals: equal means may differ beyond that by the
    order in which rows were added up, and must tie so that the label decides."""
    return F.round(F.col(metric), 12)


def with_rank(df: DataFrame, order: Sequence[Column], partition: Sequence[str] = (),
              name: str = "rank") -> DataFrame:
    """Add a 1-based position by ``order`` within each partition (ties must be broken by
    the caller's order columns)."""
    window = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(window))


def with_global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``with_rank`` over a result that grows with the data: rows are sorted in ranges, and each
    range starts after the rows of the ranges before it."""
    place = F.monotonically_increasing_id()
    ranges = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumns({"_range": F.spark_partition_id(), "_place": place}))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"))
    starts = starts.select("_range", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return (ranges.join(starts, "_range")
            .withColumn(name, F.col("_before") + F.col("_place") - F.col("_first") + 1)
            .drop("_range", "_place", "_first", "_before"))


def log_loss_summary(df: DataFrame, y: str, p: Column | str) -> DataFrame:
    """One row: mean clipped binary cross-entropy and the number of rows with a loss."""
    loss = binary_log_loss(y, p)
    return (df.select(loss.alias("_loss"))
            .agg(F.avg("_loss").alias("log_loss"), F.count("_loss").alias("rows")))
