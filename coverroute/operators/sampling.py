"""Repeatable train/test assignment by key.

The side of a row is a function of its key and a seed only: the first 32 bits of
``md5('<seed>:<key parts>')``, read as an unsigned number, are compared with
``fraction * 2^32``. Every row of a key lands on the same side, the assignment does not
depend on row order or partitioning, and a different seed gives a different assignment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_SEED = 2021


def key_uniform(keys: Sequence[str], seed: int = SPLIT_SEED) -> Column:
    """A number in [0, 1) determined by the key columns and the seed."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def assign_split(df: DataFrame, keys: Sequence[str], fraction: float = 0.7,
                 seed: int = SPLIT_SEED, name: str = "is_train") -> DataFrame:
    """Add a boolean column: True for the training side (about ``fraction`` of the keys)."""
    return df.withColumn(name, key_uniform(keys, seed) < F.lit(fraction))
