"""Structured Streaming jobs over charting rows that arrive as appended files.

* ``play_charting_stream``: keeps the current-plays table up to date (the latest ``ChartedAt`` per
  play wins).
* ``pass_counts_stream``: running pass attempts and completions per season, week and coverage; a
  streaming aggregation in update mode whose changed rows replace the earlier ones.
* ``target_cell_counts_stream``: running counts of model-frame rows per coverage and target-route
  category while play rows and player rows arrive separately, in any order; a join of two streams whose
  new rows are added to the counts.

No job sets a watermark: late rows are never dropped. Progress and state live in the checkpoint folder
passed in, so a stopped job resumes where it was. Every micro-batch writes a partition of its own, which
it replaces when it is replayed after a restart, so nothing is lost or counted twice. The table of a
stream is read by the function beside it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coverroute.plans.frames import model_play_rows, model_target_rows
from coverroute.plans.revisions import append_revisions
from coverroute.sources.batches import BATCH, read_batches, write_batch
from coverroute.sources.tables import (PLAY_BY_PLAY_SCHEMA, PLAY_KEY,
                                       SKILL_POSITION_PLAYERS_SCHEMA)


def _source(spark: SparkSession, path: str, schema: T.StructType,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """How a stream keeps its state: on disk, so that it may outgrow the memory, and in two partitions per
    core. Every micro-batch loads and commits each partition, however few rows it brings."""
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")),
                     max(16, 2 * spark.sparkContext.defaultParallelism))
    return {"spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.streaming.stateStore.providerClass":
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true"}


def _run(rows: DataFrame, mode: str, apply: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool) -> StreamingQuery:
    """Start the stream. It takes the session's settings as they are at the start, and a restarted one keeps
    the state's from its checkpoint, so they are put back for the session's other work."""
    writer = rows.writeStream.outputMode(mode).foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf, settings = rows.sparkSession.conf, _state_settings(rows.sparkSession)
    before = {name: conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        query = writer.start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    if available_now:
        query.awaitTermination()
    return query


def play_charting_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream play rows from ``source`` into the revisions under ``table_root``, from which
    ``plans.revisions.read_current_plays`` gives the current plays."""
    rows = _source(spark, source, PLAY_BY_PLAY_SCHEMA, max_files_per_trigger)
    return _run(rows, "append", lambda batch, i: append_revisions(batch, table_root, i), checkpoint, available_now)


# --- pass counts -------------------------------------------------------------------------

COUNT_KEYS = ["Season", "Week", "CoverageScheme"]
PASS_COUNTS = T.StructType([T.StructField("Season", T.IntegerType()), T.StructField("Week", T.IntegerType()),
                            T.StructField("CoverageScheme", T.StringType()), T.StructField("attempts", T.LongType()),
                            T.StructField("completions", T.LongType())])


def pass_counts_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running attempts and completions per (Season, Week, CoverageScheme) of rows with
    ``Attempt = '1'``; every arriving row counts, repeats and corrections included."""
    rows = _source(spark, source, PLAY_BY_PLAY_SCHEMA, max_files_per_trigger)
    counts = (rows.filter(F.col("Attempt") == "1")
              .groupBy(*COUNT_KEYS)
              .agg(F.count(F.lit(1)).alias("attempts"),
                   F.count_if(F.col("Completion") == "1").alias("completions")))
    return _run(counts, "update", lambda batch, i: write_batch(batch, table_root, i), checkpoint, available_now)


def read_pass_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest counts of every key."""
    latest = F.max_by(F.struct("attempts", "completions"), BATCH).alias("latest")
    return read_batches(spark, table_root, PASS_COUNTS).groupBy(*COUNT_KEYS).agg(latest).select(*COUNT_KEYS, "latest.*")


# --- target cell counts ------------------------------------------------------------------

CELL = ["CoverageScheme", "route_category"]
CELL_COUNTS = T.StructType([*[T.StructField(c, T.StringType()) for c in CELL], T.StructField("targets", T.LongType())])


def target_cell_counts_stream(spark: SparkSession, plays_source: str, players_source: str,
                              table_root: str, checkpoint: str, max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Running model-frame row counts per (CoverageScheme, route_category) from separately arriving
    play and player rows. The join keeps the play key and one more column of every row as its state and
    gives each pair once, when its later row arrives."""
    plays = _source(spark, plays_source, PLAY_BY_PLAY_SCHEMA, max_files_per_trigger)
    players = _source(spark, players_source, SKILL_POSITION_PLAYERS_SCHEMA, max_files_per_trigger)
    pairs = model_play_rows(plays).select(*PLAY_KEY, "CoverageScheme").join(
        model_target_rows(players).select(*PLAY_KEY, "route_category"), PLAY_KEY)

    def count(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy(*CELL).agg(F.count(F.lit(1)).alias("targets")), table_root, batch_id)

    return _run(pairs, "append", count, checkpoint, available_now)


def read_target_cell_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """The counts of all batches together."""
    return read_batches(spark, table_root, CELL_COUNTS).groupBy(*CELL).agg(F.sum("targets").alias("targets"))
