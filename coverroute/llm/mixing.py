"""Mixing sources to target sizes by weighted sampling without replacement.

A source whose target exceeds its size is first repeated whole, as often as it fits; the rest of
the target is a sample. For the sample every document draws an exponential key divided by its
quality weight (Efraimidis and Spirakis), so heavier documents tend to come first, and documents
are taken in key order until their sizes add up to what is left of the target.

The order is never built for a whole source. Keys are counted in narrow logarithmic bins, none of
which holds more than a small share of a source; only the bin in which the sum passes the target
is sorted. What comes out is one key limit per source, and applying it needs no shuffle.

Defined cases: a null source is a source of its own; null or negative sizes count as 0; a null,
zero or negative weight counts as the smallest weight; rows repeating an id share its key and are
taken together; a source without a target is not taken; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverroute.llm.rows import pack, unpack

#: Bins per factor e of the key; a bin holds at most about 1 / (e * BINS) of a source.
BINS = 512
SMALLEST_WEIGHT = 1e-3


def capped_targets(sizes: Mapping, weights: Mapping, total: float, limit: float) -> dict:
    """Share ``total`` among sources by weight, none above ``limit`` times its size; what a capped
    source can't take is shared again among the others by weight."""
    targets, open_sources, left = {}, set(sizes), total
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / weight > limit * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_sources}
        targets |= {s: float(limit * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def mix_sources(docs: DataFrame, targets: Mapping, id_column: str = "doc_id",
                source_column: str = "source", size_column: str = "size",
                weight: Column | None = None, seed: int = 0) -> DataFrame:
    """Every row with ``copies``, how often the mix takes it.

    ``targets`` maps each source of the mix (None for the null source) to the total size wanted.
    """
    spark = docs.sparkSession
    weight = F.lit(1.0) if weight is None else weight.cast("double")
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
    rows = pack(docs, source=F.col(source_column), id=F.col(id_column),
                size=F.greatest(F.coalesce(F.col(size_column), F.lit(0)), F.lit(0)).cast("long"),
                key=-F.log(u) / F.greatest(F.coalesce(weight, F.lit(0.0)), F.lit(SMALLEST_WEIGHT)))
    rows = rows.withColumn("bin", F.floor(F.log("key") * BINS))
    wanted = spark.createDataFrame([(s, float(t)) for s, t in targets.items()],
                                   "of string, target double")
    same = F.col("source").eqNullSafe(F.col("of"))

    by_bin = rows.groupBy("source", "bin").agg(F.sum("size").alias("size"))
    source = Window.partitionBy("source")
    bins = (by_bin.withColumn("all", F.sum("size").over(source))
            .withColumn("before", F.sum("size").over(source.orderBy("bin")) - F.col("size"))
            .join(wanted, same)
            .withColumn("epochs", F.when(F.col("all") > 0, F.floor(F.col("target") / F.col("all")))
                        .otherwise(0).cast("int"))
            .withColumn("rest", F.col("target") - F.col("epochs") * F.col("all")))
    # The bin in which the running size passes what the sample has to fill.
    cut = (bins.filter("before <= rest").groupBy("of", "epochs", "rest")
           .agg(F.max_by(F.struct("bin", "before"), "bin").alias("cut"))
           .select("of", "epochs", "rest", "cut.*").withColumnRenamed("bin", "cut_bin"))
    cut = spark.createDataFrame(cut.collect(), cut.schema)  # one row per source of the mix

    last = rows.join(cut, same & (F.col("bin") == F.col("cut_bin"))).select("of", "id", "key", "size",
                                                                           "before", "rest")
    order = Window.partitionBy("of").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(order) - F.col("size") / 2
    limits = (last.withColumn("taken", middle <= F.col("rest")).filter("taken")
              .groupBy("of").agg(F.max("key").alias("limit")))
    plan = cut.alias("c").join(limits.alias("l"), F.expr("c.of <=> l.of"), "left").select(
        "c.of", "epochs", "cut_bin", F.coalesce("limit", F.lit(0.0)).alias("limit"))
    plan = spark.createDataFrame(plan.collect(), plan.schema)

    sampled = (F.col("bin") < F.col("cut_bin")) | (F.col("key") <= F.col("limit"))
    copies = F.coalesce(F.col("epochs") + sampled.cast("int"), F.lit(0))
    return unpack(rows.join(plan, same, "left").withColumn("copies", copies), docs, "copies")
