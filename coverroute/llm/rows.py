"""Carrying whole input rows through an operator without name clashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def pack(docs: DataFrame, **columns: Column) -> DataFrame:
    """The input row as one struct ``row`` beside the given working columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return docs.select(row, *[c.alias(name) for name, c in columns.items()])


def unpack(packed: DataFrame, docs: DataFrame, *added: str) -> DataFrame:
    """The columns of ``docs`` followed by ``added``. An input column named like an added one is
    replaced by it."""
    taken = {name.lower() for name in added}
    return packed.select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in taken],
        *added)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other letters as they are."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, letters.upper(), letters))
