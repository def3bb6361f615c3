"""The corpus pipeline: from raw documents to token ids, one stage after the other.

Each stage takes the documents that the stage before it kept, and its decisions take effect. The
result of a stage is written to the shared folder and read again before the next one starts, so a
lost machine costs at most the stage at work.

Defined cases, in every stage: a null text counts as empty; other columns come back as they were, also
those named like a column that a stage works with; an empty table gives an empty result. What a stage
does with ties, repeated rows and null ids is said in the module that it calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverroute.llm import exact_copies, jaccard_join, jobs, mixing, piece_codec, quality_model
from coverroute.llm.rows import pack, unpack
from coverroute.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; those without words are among them."""
    rows = pack(docs, text=F.col("text"))
    return unpack(quality_model.classify_quality(rows).filter("accepted"), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares three quarters of its five-word shingles."""
    return jaccard_join.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target sizes: documents of scarce sources repeat, documents of
    plentiful ones are sampled."""
    rows = jobs.with_size_and_quality(pack(docs, doc_id=F.col("doc_id"), source=F.col("source"), text=F.col("text")))
    taken = jobs.mix_documents(rows.drop("text")).filter("copies > 0")
    return unpack(taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))), docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every text into token ids."""
    ids = piece_codec.encode_pieces(F.col("text"), jobs.piece_model())
    return docs.select("doc_id", "source", ids.alias("piece_ids"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the folder."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
