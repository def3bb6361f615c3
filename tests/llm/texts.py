"""Small made-up document tables for the tests: ordinary prose, copies, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ("the of and river stone paper window quiet sailing under bright morning carries letter "
         "garden über élan niño 東京 market seven old walks slowly toward station").split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", " ", "  ", ".\n", ", "])
                   for _ in range(words))


#: Made-up texts that stress an operator: nothing, blanks only, every kind of white space,
#: one very long word, a very long text, control characters, repeated lines and words.
ODD_TEXTS = [None, "", " ", "\n\n\t ", "a", "a\x0bb\x0cc\r\nd\x00e", "x" * 30_000, prose(99, 12_000),
             "same line here\n" * 40, "ha " * 300, "tab\tand  double  space nbsp", "﻿bom 😀 emoji 😀"]


def rows(extra: list[str | None] = (), n: int = 40) -> list[tuple]:
    texts = [prose(i, 5 + 7 * i) for i in range(n)] + [prose(3, 26)] * 5 + ODD_TEXTS + list(extra)
    return [(i * 3 % 997, t, "en", [None, "b", "a", "", "z"][i % 5], i) for i, t in enumerate(texts)]


def write(spark: SparkSession, folder, data: list[tuple]) -> str:
    """Store the rows as ``documents.parquet`` and return the folder."""
    spark.createDataFrame(data, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def by_id(result: DataFrame) -> dict:
    got = {r["doc_id"]: r for r in result.collect()}
    return got
