"""Current version of every play: the charting row with the latest ``ChartedAt`` wins.

Merging is associative, commutative and idempotent (the greatest whole row per key, ordered by
``ChartedAt`` first and then by every column, so rows charted at the same instant are broken the
same way every time), so the result does not depend on how rows were batched, in which order batches arrive, or whether a
batch is applied twice. Picking the greatest row sorts whole rows, so they are dealt by key first: a task
then sorts its share of the plays and not all rows of a large file.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverroute.session import output_folder
from coverroute.sources.batches import BATCH, read_batches, write_batch
from coverroute.sources.tables import PLAY_BY_PLAY_SCHEMA, PLAY_KEY, apply_schema, read_table

ORDER_COLUMN = "ChartedAt"


def latest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per non-null key: the row with the greatest ``order``; among rows sharing it,
    the greatest by the remaining columns in column order (nulls lowest), so the choice does
    not depend on row order or partitioning."""
    cols = df.columns
    keyed = df.filter(reduce(and_, [F.col(k).isNotNull() for k in keys]))
    row = F.struct(F.col(order).alias("_order"), *[F.col(c) for c in cols if c != order],
                   F.col(order))
    latest = keyed.repartition(*keys).groupBy(*keys).agg(F.max(row).alias("_row"))
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def current_plays(plays: DataFrame) -> DataFrame:
    """The current-plays table of a set of charting rows."""
    return latest_per_key(apply_schema(plays, PLAY_BY_PLAY_SCHEMA), PLAY_KEY, ORDER_COLUMN)


def append_revisions(batch: DataFrame, root: str, batch_id: int) -> None:
    """Add a batch of charting rows to the revisions kept under ``root``. Only the batch itself is
    written, however old the plays that it corrects; the same batch again changes nothing."""
    write_batch(apply_schema(batch, PLAY_BY_PLAY_SCHEMA).dropna(subset=PLAY_KEY), root, batch_id)


def read_current_plays(spark: SparkSession, root: str) -> DataFrame:
    """The current-plays table of all revisions kept under ``root``. Corrections are rare, so these are
    hardly more rows than there are plays."""
    return current_plays(read_batches(spark, root, PLAY_BY_PLAY_SCHEMA).drop(BATCH))


def upsert_play_revisions(spark: SparkSession, plays: DataFrame, root: str, batches: int = 1) -> DataFrame:
    """Merge charting rows in ``batches`` slices, in charting order, and write the current-plays table
    under ``root``."""
    time = F.unix_micros(ORDER_COLUMN)
    first, last = plays.agg(F.min(time), F.max(time)).first()
    slot = F.least(F.floor((time - F.lit(first)) * batches / F.lit(max((last or 0) - (first or 0), 1))),
                   F.lit(batches - 1))
    for i in range(batches):
        append_revisions(plays.filter(F.coalesce(slot, F.lit(0)) == i), f"{root}/revisions", i)
    read_current_plays(spark, f"{root}/revisions").write.mode("overwrite").parquet(f"{root}/current")
    return spark.read.schema(PLAY_BY_PLAY_SCHEMA).parquet(f"{root}/current")


def upsert_play_revisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the play table, in three batches by charting time, into the current-plays table of the
    data set."""
    return upsert_play_revisions(spark, read_table(spark, folder, "play_by_play"),
                                 output_folder(spark, "upsert_play_revisions", folder), batches=3)
