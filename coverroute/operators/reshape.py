"""Reshaping operators: wide counts per category, lengthening, row sums.

The wide form names its categories up front instead of discovering them from the data, which
would cost an extra job and make the schema data-dependent; a category that never occurs still
gets its column, filled with 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_counts(df: DataFrame, keys: Sequence[str], category: str,
                 categories: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """One row per key with one count column per category (0 when absent).

    Written as conditional counts in a single aggregation, so partial aggregation runs before
    the shuffle and each key's rows are combined map-side.
    """
    names = list(names or categories)
    cat = F.col(category)
    return df.groupBy(*keys).agg(*[
        F.count_if(cat == F.lit(c)).alias(n) for c, n in zip(categories, names)
    ])


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                    name_col: str, value_col: str) -> DataFrame:
    """One row per input row and listed column, zeros included."""
    return df.unpivot(list(ids), list(columns), name_col, value_col)


def row_sum(columns: Sequence[str]) -> Column:
    """Sum of several columns of the same row."""
    return reduce(add, [F.col(c) for c in columns])
