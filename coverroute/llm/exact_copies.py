"""Exact deduplication: documents whose texts are equal up to runs of white space.

Texts are grouped by a 128-bit content hash and, inside a hash, by their bytes, so a hash
collision never merges two texts. Copies collapse on the map side of the aggregation, so a text
that makes up a third of the table still reaches the reducer as one row per task. The document
with the smallest id of each group stays.

Defined cases: a null text counts as empty, and all empty texts are one group; a null id is
larger than every other id; rows that repeat both id and text are one document, counted as often
as they occur; an empty table gives an empty result. Other columns are passed through; one named
like an added column is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverroute.llm.rows import SPACE, pack, unpack
from coverroute.session import materialize


def normalised_text(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def content_hash(text: Column) -> Column:
    """128 bits of the text's bytes."""
    return F.unhex(F.md5(text))


def mark_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      fingerprint: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Every row of ``docs`` with ``keep_id`` (the id of the row that stays of its group),
    ``group_size`` and ``kept``."""
    rows = pack(docs, id=F.col(id_column), text=normalised_text(F.col(text_column)))
    rows = rows.withColumn("hash", fingerprint(F.col("text")))
    sizes = [F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    groups = materialize(rows.groupBy("hash", "text").agg(*sizes).drop("text"))
    collided = groups.groupBy("hash").count().filter("count > 1").select("hash")
    if collided.isEmpty():
        marked = rows.drop("text").join(groups, "hash")
    else:
        twins = rows.join(collided, "hash")
        by_bytes = twins.groupBy("hash", "text").agg(*sizes)
        marked = (rows.join(collided, "hash", "left_anti").join(groups, "hash")
                  .unionByName(twins.join(by_bytes, ["hash", "text"])))
    marked = marked.withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")))
    return unpack(marked, docs, "keep_id", "group_size", "kept")


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The documents that stay, one row each, with the columns of ``docs``. The texts are shuffled once
    to be compared and once, in whole rows, to pick those that stay."""
    text = normalised_text(F.col(text_column))
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    stays = materialize(texts.groupBy(content_hash(F.col("text")).alias("hash"), "text")
                        .agg(F.min("id").alias("id")).select("id", "hash"))
    rows = pack(docs, own_id=F.col(id_column), own_hash=content_hash(text))
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("hash"))
    left = rows.join(stays, same, "left_semi")
    ids = docs.select(F.col(id_column).alias("id"), content_hash(text).alias("hash"))
    if not ids.groupBy("id", "hash").count().filter("count > 1").isEmpty():
        left = left.dropDuplicates(["own_id", "own_hash"])
    return unpack(left, docs)
