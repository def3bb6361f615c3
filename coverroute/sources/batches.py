"""Tables that grow by batches: plain Parquet, one partition ``batch=<id>`` per batch.

A batch that is written again, after a stop or by a stream that replays it, replaces its own partition
and nothing else. Older rows are never rewritten; what they add up to is worked out by the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from coverroute.session import read_if_written

BATCH = "batch"


def write_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{root}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows with the id of their batch; no rows before the first batch."""
    whole = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    rows = read_if_written(spark, root, whole)
    return spark.createDataFrame([], whole) if rows is None else rows
