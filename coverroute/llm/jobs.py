"""Jobs over the ``documents`` table: each applies one operator to the whole table and returns
one row per document.

Every job takes (spark, folder), where the folder holds ``documents.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverroute.llm import (common_lines, exact_copies, fill_middle, jaccard_join, licences, mixing,
                            personal_data, piece_codec, quality_model, repeated_lines, secret_scan,
                            sharding)
from coverroute.llm.rows import WORD
from coverroute.llm.spans import listed
from coverroute.session import materialize

SHARDS = 40


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 40 shards by a uniform shuffle; shard row counts differ by at
    most one. ``size`` is the text's UTF-8 bytes plus 16, ``text_crc32`` its checksum."""
    text = F.coalesce("text", F.lit(""))
    rows = read_documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"))
    return sharding.shuffle_into_shards(rows, SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int"))


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays of its group of equal texts, and the SHA-256 of
    its normalised text."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    marked = exact_copies.mark_exact_copies(docs.withColumn(
        "text_sha256", F.sha2(exact_copies.normalised_text(F.col("text")), 256)))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def with_size_and_quality(docs: DataFrame) -> DataFrame:
    """``size``, the words of the text, and ``quality``, its share of ordinary signs."""
    text = F.coalesce("text", F.lit(""))
    symbols = F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:!?'-]"))
    return docs.withColumns({
        "size": F.regexp_count(text, F.lit(WORD)).cast("long"),
        "quality": 1 - symbols / F.greatest(F.length(text), F.lit(1))})


def mix_documents(docs: DataFrame) -> DataFrame:
    """Every document with ``copies``, how often the mix takes it, and ``source_size`` and
    ``target`` of its source, in words; ``docs`` has ``size`` and ``quality``.

    All sources are mixed to weights 1, 2, 3, repeating in name order, over as many words as there
    are; no source is taken more than three times over. Good documents tend to go first.
    """
    totals = {r[0]: r[1] for r in docs.groupBy("source").agg(F.sum("size")).collect()}
    names = sorted(s for s in totals if s is not None) + [None] * (None in totals)
    weights = {s: 1 + i % 3 for i, s in enumerate(names)}
    targets = mixing.capped_targets(totals, weights, sum(totals.values()), 3)
    mixed = mixing.mix_sources(docs, targets, weight=F.col("quality"))
    per_source = docs.sparkSession.createDataFrame(
        [(s, totals[s], float(targets[s])) for s in names], "of string, source_size long, target double")
    return mixed.join(per_source, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def mix_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = with_size_and_quality(read_documents(spark, folder).select("doc_id", "source", "text"))
    mixed = mix_documents(materialize(docs.drop("text")))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def common_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document, and whether it is kept: it must have 50
    words, not repeat itself, and not consist of lines that its source repeats everywhere."""
    docs = read_documents(spark, folder).select("doc_id", "source", "text")
    counted = docs.withColumn("counts", common_lines.text_counts(F.col("text")))
    judged = common_lines.drop_common_lines(counted).select("doc_id", "counts.*", "lost_chars",
                                                            "depleted")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & ~F.col("depleted"))


def secret_spans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts of the known forms, a digest of their places, and all
    spans, those that only look random included."""
    docs = secret_scan.scan_secrets(read_documents(spark, folder).select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return docs.select(
        "doc_id", *[_count_kind("secrets", kind).alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]],
        F.sha2(listed(known, secret_scan.KINDS).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets"), secret_scan.KINDS).alias("spans"))


def _count_kind(spans: str, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    groups = jaccard_join.similar_groups(read_documents(spark, folder).select("doc_id", "text"))
    return groups.withColumnRenamed("id", "doc_id")


def piece_model(folder: str | None = None) -> piece_codec.PieceModel:
    """The SentencePiece model in the tokenizer folder, by default that of TOKENIZER_DIR."""
    return piece_codec.PieceModel.load(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its exact text."""
    coded = piece_codec.code_both_ways(F.col("text"), piece_model())
    return read_documents(spark, folder).select("doc_id", coded.alias("coded")).select(
        "doc_id", F.col("coded.ids").alias("piece_ids"), "coded.restored")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the corpus alone, and whether it is accepted."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return quality_model.classify_quality(docs).select("doc_id", "quality", "accepted")


def licence_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document: places of the plain phrases, and all labels, those found
    from the wording of whole notices included."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, folder).select(
        "doc_id", "text", licences.count_words(text).alias("n_words"),
        licences.named_licences(text).alias("named"))
    starts = F.transform("named", lambda x: x["start"])

    def word_at(start):
        before = F.substring(text, F.lit(1), start.cast("int"))
        return F.when(F.size("named") > 0, licences.count_words(before))

    # What needs the text is worked out before the scan, whose join then moves no texts.
    found = licences.scan_licences(docs.withColumns({
        "first_word": word_at(F.array_min(starts)), "last_word": word_at(F.array_max(starts))}))
    names = F.transform("named", lambda x: x["label"])
    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), "first_word", "last_word",
        F.array_join(F.array_sort(F.array_distinct(names)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(names, "licences")), ",").alias("labels"),
        F.when(F.size("named") > 0, 1.0).otherwise(F.col("licence_score")).alias("score"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the known forms, a digest of their places, and
    all spans, those found from context included."""
    docs = personal_data.find_personal_data(read_documents(spark, folder).select("doc_id", "text"))
    kinds = personal_data.KINDS
    known = F.filter("personal", lambda s: s["kind"] != "context")
    return docs.select(
        "doc_id", *[_count_kind("personal", kind).alias(f"n_{kind}") for kind in kinds[:4]],
        F.sha2(listed(known, kinds, by_kind_first=True).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("personal"), kinds, by_kind_first=True).alias("spans"))


def fill_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training: its units, the form and parts it
    got, and digests of the output and of the text restored from it."""
    docs = fill_middle.rearrange(read_documents(spark, folder).select("doc_id", "text"))
    restored = fill_middle.restore_text(F.col("output"), F.col("form"))
    return docs.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       _sha256(F.col("output")).alias("output_sha256"), _sha256(restored).alias("restored_sha256"))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that stand in other documents, too: how many lines it had and
    lost, and a digest of what stays."""
    docs = repeated_lines.mark_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))
    left = F.when(F.col("n_dropped") == 0, F.coalesce("text", F.lit(""))).otherwise(
        repeated_lines.kept_text(F.col("text"), F.col("kept_lines")))
    return docs.select("doc_id", F.col("n_lines").cast("long"), F.col("n_dropped").cast("long"),
                       _sha256(left).alias("kept_sha256"))
