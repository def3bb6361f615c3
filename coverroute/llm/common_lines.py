"""Quality rules on lines: text that many documents of a host repeat is boilerplate.

Lines are normalised (case and white space) and hashed together with their host. A line found in
more than a share of the host's distinct documents is removed everywhere on that host, and a
document that loses too much of its text is rejected. As the limit is a share, it means the same on
small and large hosts; a few documents are too little evidence, so there is a least number as well.
Copies of one document count once, so a page that was crawled often does not turn its own text into
boilerplate.

Counts combine on the map side and rows are joined on the hashed line, so a line that a third of
all documents share is counted and removed in parallel.

Defined cases: a null text is empty and is kept or rejected by the caller's other rules, as
nothing can be removed from it; a null host is a host of its own; blank lines are never removed;
rows repeating an id are judged together; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverroute.llm.rows import SPACE, WORD, pack, unpack
from coverroute.llm.spans import let
from coverroute.session import materialize


def host_name(host: Column) -> Column:
    return F.coalesce(host, F.lit("\0"))


def line_key(host: Column, line: Column) -> Column:
    """Hash of a normalised line on its host; null for a blank line."""
    plain = F.trim(F.regexp_replace(F.lower(line), SPACE, " "))
    return F.when(plain != "", F.xxhash64(host_name(host), plain))


def drop_common_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      host_column: str = "source", max_documents: int = 10,
                      max_share: float = 0.05, max_lost: float = 0.8) -> DataFrame:
    """Every row with its text freed of common lines, ``lost_chars`` (characters of the lines
    removed) and ``depleted`` (more than the share ``max_lost`` of all characters is gone).

    A line is common if it stands in more than ``max_documents`` distinct documents of its host and
    in more than the share ``max_share`` of them.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    host = F.col(host_column)
    lines = F.transform(F.split(text, "\n"), lambda line: F.struct(
        line_key(host, line).alias("line"), F.length(line).cast("long").alias("chars")))
    found = materialize(
        docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("content"),
                    F.xxhash64(host_name(host)).alias("host"), F.explode(lines).alias("x"))
        .select("id", "content", "host", "x.*").filter("line is not null")
        .groupBy("id", "content", "host", "line").agg(F.sum("chars").alias("chars")))
    hosts = found.groupBy("host").agg(F.countDistinct("content").alias("host_documents"))
    common = (found.groupBy("host", "line").agg(F.countDistinct("content").alias("documents"))
              .filter(F.col("documents") > max_documents).join(hosts, "host")
              .filter(F.col("documents") > max_share * F.col("host_documents")).select("line"))
    lost = (found.join(common, "line").groupBy("id")
            .agg(F.collect_set("line").alias("common"), F.sum("chars").alias("lost_chars")))

    rows = pack(docs, own=F.col(id_column), host=host, full=text, chars=F.length(text))
    rows = rows.join(lost, F.col("own").eqNullSafe(F.col("id")), "left")
    left = F.array_join(F.filter(F.split("full", "\n"), lambda line: ~F.coalesce(
        F.array_contains("common", line_key(F.col("host"), line)), F.lit(False))), "\n")
    rows = rows.select(
        "row", F.when(F.col("common").isNull(), F.col("row").getField(text_column)).otherwise(left)
        .alias(text_column), F.coalesce("lost_chars", F.lit(0)).alias("lost_chars"),
        F.coalesce(F.col("lost_chars") > max_lost * F.col("chars"), F.lit(False)).alias("depleted"))
    return unpack(rows, docs, text_column, "lost_chars", "depleted")


def repeated_words(words: Column) -> Column:
    """Number of words that stand in a three-word window found at least twice in the text."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(pairs: Column) -> Column:
            starts = F.transform(pairs, lambda x, j: F.when(
                (x["h"] == F.get(pairs, j - 1)["h"]) | (x["h"] == F.get(pairs, j + 1)["h"]), x["i"]))
            return let(F.array_compact(starts), lambda at: F.size(F.array_distinct(F.concat(
                at, F.transform(at, lambda i: i + 1), F.transform(at, lambda i: i + 2)))))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            let(ordered, twice))

    hashed = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, 0).otherwise(
        let(F.slice(hashed, F.lit(1), F.size(words) - 2), covered)).cast("long")


def text_counts(text: Column) -> Column:
    """Struct of word, symbol and repetition counts of one text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(F.array_remove(F.split(text, SPACE), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words")))
