"""Line deduplication: lines that stand in several documents stay in one of them only.

Every line becomes a row of (128-bit hash, document, position). The rows are range-partitioned by hash
and sorted by document and position behind it, so each hash passes by as one run, whose first document
keeps its lines. A few hashes may hold a large part of all rows and would fill a single partition. A
sketch of frequent items names them; they are settled by two aggregations that combine before the
shuffle, and the result doesn't depend on which ones the sketch names.

What comes back per document is no text but a bitmap of the lines that stay, run-length encoded. A
document that loses nothing has one run.

Defined cases: a null or empty text is one empty line; rows with equal ids are one document when
documents are counted, and each keeps its own lines; a null id is smaller than all others; an empty
table gives an empty result. An input column named like an added one is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverroute.llm.rows import lower_ascii, pack, unpack
from coverroute.session import materialize

BLANKS = " \t\n\x0b\x0c\r"
#: Items that the sketch tracks, and the most that it names. A hash with more than about one in 1,500
#: of all rows is always among them.
TRACKED, NAMED = 2000, 1000


def line_key(line: Column) -> Column:
    """What lines are compared by: the line without outer white space, A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


def line_rows(docs: DataFrame, id_column: str, text_column: str, least_length: int) -> DataFrame:
    """(id, text_hash, position, high, low): one row per line whose key is long enough."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"),
                        F.posexplode(F.split(text, "\n")).alias("position", "line"))
    keys = lines.filter(F.length("line") >= least_length).withColumn("key", line_key(F.col("line")))
    return keys.filter(F.length("key") >= least_length).select(
        "id", "text_hash", "position", F.xxhash64("key").alias("high"),
        F.xxhash64(F.lit(1), "key").alias("low"))


def _repeats_of_frequent(rows: DataFrame, frequent: DataFrame, least_documents: int) -> DataFrame:
    """Lines of the named hashes that don't stand in the last document of their hash."""
    rows = rows.join(F.broadcast(frequent), "high")
    facts = rows.groupBy("high", "low").agg(F.max("id").alias("last"),
                                            F.count_distinct(F.struct("id")).alias("documents"))
    known = facts.filter(F.col("documents") >= least_documents)  # no more rows than hashes named
    return rows.join(F.broadcast(known), ["high", "low"]).filter(~F.col("id").eqNullSafe(F.col("last")))


def _repeats_in_order(rows: DataFrame, least_documents: int) -> DataFrame:
    """The same for all other hashes, by one pass over each range of hashes."""
    of_hash = Window.partitionBy("high", "low")
    ordered = (rows.repartitionByRange("high", "low")
               .sortWithinPartitions("high", "low", F.desc_nulls_last("id"), "position"))
    places = ordered.withColumn("place", F.dense_rank().over(of_hash.orderBy(F.desc_nulls_last("id"))))
    return places.withColumn("documents", F.max("place").over(of_hash)).filter(
        (F.col("documents") >= least_documents) & (F.col("place") > 1))


def kept_runs(dropped: Column, n_lines: Column) -> Column:
    """The lines that stay, as runs of (first, lines), from the sorted positions that go."""
    ends = F.concat(dropped, F.array(n_lines))
    starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda p: p + 1))
    runs = F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("first"), (b - a).alias("lines")))
    return F.filter(runs, lambda r: r["lines"] > 0)


def mark_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        least_length: int = 20, least_documents: int = 3) -> DataFrame:
    """Every row with ``n_lines``, ``n_dropped`` and ``kept_lines``, the run-length encoded bitmap of
    lines that stay.

    A line of at least ``least_length`` characters that stands in ``least_documents`` documents or more
    stays only in the one with the largest id, there as often as it occurs.
    """
    rows = materialize(line_rows(docs, id_column, text_column, least_length))
    frequent = materialize(rows.select(F.expr(f"explode(approx_top_k(high, {NAMED}, {TRACKED}).item)")
                                       .alias("high")))
    place = ["id", "text_hash", "position"]
    repeats = (_repeats_of_frequent(rows, frequent, least_documents).select(place).unionByName(
        _repeats_in_order(rows.join(F.broadcast(frequent), "high", "left_anti"), least_documents).select(place)))
    dropped = repeats.groupBy("id", "text_hash").agg(F.array_sort(F.collect_set("position")).alias("dropped"))

    text = F.coalesce(F.col(text_column), F.lit(""))
    whole = pack(docs, own=F.col(id_column), own_hash=F.xxhash64(text), n_lines=F.regexp_count(text, F.lit("\n")) + 1)
    same = F.col("own").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash"))
    marked = whole.join(dropped, same, "left").withColumn(
        "dropped", F.coalesce("dropped", F.array().cast("array<int>")))
    return unpack(marked.withColumns({
        "n_dropped": F.size("dropped"), "kept_lines": kept_runs(F.col("dropped"), F.col("n_lines"))}),
        docs, "n_lines", "n_dropped", "kept_lines")


def kept_text(text: Column, kept_lines: Column) -> Column:
    """The lines that stay, joined again."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.array_join(F.flatten(F.transform(
        kept_lines, lambda run: F.slice(lines, run["first"] + 1, run["lines"]))), "\n")
