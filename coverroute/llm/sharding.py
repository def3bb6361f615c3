"""Uniform shuffle of a table into shards whose row counts differ by at most one.

1. Every input partition permutes its rows locally.
2. A communication matrix says how many rows each partition sends to each shard. Its rows sum to
   the partition sizes, its columns to the exact shard sizes, and it is drawn from the
   multivariate hypergeometric distribution, which is what a uniform shuffle of all rows gives.
3. Rows move by that matrix, and each shard permutes what it received.

The matrix is drawn by halving: the root holds all partitions and the shard sizes; each step
splits a set of partitions in two and draws how much of every shard the first half fills. The
halves are then independent, so each level is one narrow step over the sets, and only partition
sizes are ever gathered, never rows.

Defined cases: repeated rows are separate rows; nulls and empty texts are ordinary values; an
empty table gives an empty result. The result depends on the seed and on how the input is
partitioned; rerunning over the same files gives the same shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverroute.llm.rows import pack, unpack
from coverroute.llm.spans import let
from coverroute.session import materialize

#: Standard deviations, and extra steps, around the mean beyond which a draw has no weight left
#: in double precision.
TAIL_DEVIATIONS, TAIL_STEPS = 9, 30


def uniform(*keys: Column) -> Column:
    """A repeatable uniform number in (0, 1) for the given keys."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``drawn`` items, taken from ``total`` without replacement, are among the
    ``marked`` ones: the quantile of the uniform number ``u``."""
    n, m, k = (c.cast("double") for c in (total, marked, drawn))
    mean = F.when(n > 0, k * m / n).otherwise(0.0)
    spread = F.when(n > 1, F.sqrt(mean * (n - m) / n * (n - k) / (n - 1))).otherwise(0.0)
    reach = F.lit(TAIL_DEVIATIONS) * spread + F.lit(TAIL_STEPS)
    low = F.greatest(F.floor(mean - reach), drawn + marked - total, F.lit(0)).cast("long")
    high = F.least(F.ceil(mean + reach), drawn, marked).cast("long")

    def weigh(support: Column, limit: Column | None = None) -> Column:
        """Adds up relative weights over the support; with a limit, the value that reaches it."""
        start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"),
                         support[0].alias("value"))

        def step(state: Column, x: Column) -> Column:
            ratio = (m - x) * (k - x) / ((x + 1.0) * F.greatest(n - m - k + x + 1.0, F.lit(1.0)))
            return F.struct(
                (state["weight"] * ratio).alias("weight"),
                (state["sum"] + state["weight"]).alias("sum"),
                (state["value"] if limit is None
                 else F.when(state["sum"] < limit, x).otherwise(state["value"])).alias("value"))

        return F.aggregate(support, start, step)

    return let(F.sequence(low, high), lambda support: let(
        u * weigh(support)["sum"], lambda limit: weigh(support, limit)["value"]))


def fill_half(quota: Column, size: Column, *keys: Column) -> Column:
    """How much of each shard's ``quota`` a part of ``size`` rows fills (multivariate
    hypergeometric, one shard after the other)."""
    total = F.aggregate(quota, F.lit(0).cast("long"), lambda s, x: s + x)
    start = F.struct(total.alias("total"), size.alias("size"),
                     F.array().cast("array<long>").alias("filled"))

    def step(state: Column, marked: Column) -> Column:
        x = hypergeometric(state["total"], marked, state["size"],
                           uniform(*keys, F.size(state["filled"])))
        return let(x, lambda x: F.struct(
            (state["total"] - marked).alias("total"), (state["size"] - x).alias("size"),
            F.concat(state["filled"], F.array(x)).alias("filled")))

    return F.aggregate(quota, start, step)["filled"]


def communication_matrix(sizes: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """(part, quota): how many rows of each part go to each shard, drawn at random.

    ``sizes`` holds (part, size), one row per input partition.
    """
    parts, total = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    shard_rows = F.array(*[F.lit(total // shards + (s < total % shards)).cast("long")
                           for s in range(shards)])
    nodes = sizes.agg(F.sort_array(F.collect_list(F.struct("part", "size"))).alias("parts")).select(
        "parts", shard_rows.alias("quota"))
    for _ in range(max(parts - 1, 0).bit_length()):
        half = F.ceil(F.size("parts") / 2).cast("int")
        split = nodes.select(
            F.slice("parts", F.lit(1), half).alias("first"),
            F.slice("parts", half + 1, F.size("parts")).alias("second"), "quota")
        size = F.aggregate("first", F.lit(0).cast("long"), lambda s, x: s + x["size"])
        split = split.withColumn("filled", F.when(F.size("second") == 0, F.col("quota")).otherwise(
            fill_half(F.col("quota"), size, F.lit(seed), F.col("first")[0]["part"],
                      F.size("first"))))
        nodes = split.select(F.inline(F.array(
            F.struct(F.col("first").alias("parts"), F.col("filled").alias("quota")),
            F.struct(F.col("second").alias("parts"),
                     F.zip_with("quota", "filled", lambda q, f: q - f).alias("quota"))))
        ).filter(F.size("parts") > 0)
    return nodes.filter(F.size("parts") > 0).select(F.col("parts")[0]["part"].alias("part"), "quota")


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0,
                        rows_per_sort: int = 500_000) -> DataFrame:
    """Every row with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place in the shard.

    A shard larger than ``rows_per_sort`` is ordered in several independent pieces.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    position = F.monotonically_increasing_id()
    permuted = (pack(rows, key=F.xxhash64(F.lit(seed), position)).sortWithinPartitions("key")
                .withColumn("at", position))
    local = materialize(permuted.select(
        "row", F.shiftright("at", 33).alias("part"),
        F.col("at").bitwiseAND(F.lit((1 << 33) - 1)).alias("place")))

    sizes = materialize(local.groupBy("part").agg(F.count(F.lit(1)).alias("size")))
    no_sums = F.struct(F.lit(0).cast("long").alias("sum"),
                       F.array().cast("array<long>").alias("ends"))
    ends = F.aggregate("quota", no_sums, lambda sums, q: F.struct(
        (sums["sum"] + q).alias("sum"),
        F.concat(sums["ends"], F.array(sums["sum"] + q)).alias("ends")))["ends"]
    matrix = materialize(communication_matrix(sizes, shards, seed).select(
        "part", ends.alias("ends")))

    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    pieces = max(1, -(-total // (shards * rows_per_sort)))
    key = F.xxhash64(F.lit(seed + 1), "part", "place")
    dealt = local.join(matrix, "part").select(
        "row", F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard"),
        key.alias("key"), F.pmod(key, F.lit(pieces)).alias("piece"), "part", "place")
    earlier = Window.partitionBy("shard").orderBy("piece")
    before = dealt.groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("size")).select(
        "shard", "piece", (F.sum("size").over(earlier) - F.col("size")).alias("before"))
    order = Window.partitionBy("shard", "piece").orderBy("key", "part", "place")
    placed = (dealt.withColumn("rank", F.row_number().over(order) - 1)
              .join(before, ["shard", "piece"])
              .withColumn("slot", F.col("before") + F.col("rank")))
    return unpack(placed, rows, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=N``, in slot order, large shards as several
    files."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
