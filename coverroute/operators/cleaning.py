"""Row-level cleaning operators: flags, binning, sentinel replacement, level collapsing.

Each takes column names as arguments, so it works on any table with those columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverroute.functions.columns import indicator, not_in


def with_indicator_flags(df: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    """Add 0/1 columns from conditions; a null condition gives a null flag."""
    return df.withColumns({name: indicator(cond) for name, cond in flags.items()})


def filter_not_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Remove rows whose value is listed; rows with a null value are kept."""
    return df.filter(not_in(column, values))


def replace_sentinel(df: DataFrame, replacements: Mapping[str, str], sentinel: str = "NULL") -> DataFrame:
    """Replace an exact sentinel text with a substitute text, per column."""
    return df.withColumns({
        c: F.when(F.col(c) == F.lit(sentinel), F.lit(value)).otherwise(F.col(c))
        for c, value in replacements.items()
    })


def collapse_levels(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Recode listed values to a shared label; every other value passes through unchanged."""
    x = F.col(column)
    expr = None
    for source, target in mapping.items():
        cond = x == F.lit(source)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return df.withColumn(column, expr.otherwise(x) if expr is not None else x)


def drop_incomplete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove rows with a null in any of the given columns."""
    return df.dropna(how="any", subset=list(columns))
