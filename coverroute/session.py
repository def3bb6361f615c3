"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def build_session(master: str | None = None, app_name: str = "coverroute",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC timestamps, adaptive execution (partition coalescing and skew-join splitting) and the
    web UI off. On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep intermediate tables write under this folder. It must be set
    by whoever runs the session (a shared file system on a cluster); nothing falls back to a
    machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value.rstrip("/")


def output_folder(spark: SparkSession, name: str, data_folder: str) -> str:
    """Where the job ``name`` keeps what it writes for one data set: every data set has a folder
    of its own, so a run never touches the results of another."""
    tag = hashlib.md5(data_folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/coverroute/{name}/{tag}"


def resumable_folder(spark: SparkSession, name: str, data_folder: str, tables: list[str]) -> str:
    """An output folder for a job that skips work it has finished: one per state of its input, told by
    the names, sizes and times of the tables' files. New data at the same path starts afresh."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([f"{data_folder.rstrip('/')}/{t}.parquet" for t in tables]))
    state = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0] or 0
    return f"{output_folder(spark, name, data_folder)}/{state & (2**64 - 1):016x}"


def read_if_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there. A table that
    exists but can't be read raises when it is read."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used where one intermediate feeds two branches of a plan (for example a frame joined with
    an aggregate of itself): both branches then read the written rows instead of recomputing
    the joins behind them, the read is columnar with column pruning and size statistics, and a
    lost executor costs a re-read, not a recomputation. Each call writes a new folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/frames/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
