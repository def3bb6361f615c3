"""Finding licence notices in texts by a positional index of rare words.

The index holds, for every word of some well-known notices, at which places of which notice it
stands. How rare a word is gets counted over all documents. In each document that may hold a
notice, the rarest of the notice's words that it contains are looked up: every place of one says
where the notice would have to start. Words that stand at the same distances as in the notice vote
for the same start, weighted by rarity. A start with enough votes is reported if the document also
contains the notice's mandatory key phrase.

Only documents with some key phrase are looked at word by word; no other can be reported.

Defined cases: a null text counts as empty and has no labels; rows repeating an id are scanned
together; an empty table gives an empty result. Words are runs of ASCII letters, digits and all
signs beyond ASCII, without regard to ASCII case.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverroute.llm.rows import pack, unpack
from coverroute.llm.spans import find_all, let
from coverroute.session import materialize

#: Phrases that name a licence by themselves, and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Notices: label, text, mandatory key phrase.
NOTICES = [
    ("mit", "Released under the MIT License", "mit license"),
    ("mit", "Permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files to deal in the software without restriction",
     "permission is hereby granted free of charge"),
    ("apache-2", "Licensed under the Apache License Version 2 0", "apache license"),
    ("bsd", "Redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met", "redistribution and use"),
    ("gpl", "This work is licensed under the GNU General Public License version 3",
     "gnu general public license"),
    ("gpl", "This program is free software you can redistribute it and or modify it under the terms "
            "of the GNU General Public License as published by the Free Software Foundation",
     "gnu general public license"),
    ("cc-by-nc", "Licensed under CC BY NC 4 0", "cc by nc"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4 0 International License",
     "creative commons attribution"),
    ("proprietary", "All rights reserved No part of this publication may be reproduced without the "
                    "prior written permission of the publisher", "all rights reserved no part"),
]

#: Words too common in any text to point at a notice.
COMMON = set("a all and any are as by can for in is it may no of or that the this to use with you".split())

#: Rarest words of a notice in a document that tell where it may start.
ANCHORS = 3

WORD_SIGN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def phrase_pattern(*phrases: str) -> str:
    """A pattern for places where the words of a phrase stand one after the other."""
    some = "|".join(GAP.join(map(re.escape, p.split())) for p in phrases)
    return f"(?i)(?<!{WORD_SIGN})(?:{some})(?!{WORD_SIGN})"


def holds_phrase(text: Column, *phrases: str) -> Column:
    """Whether a phrase stands in the text. The pattern, which is slow, is only tried on texts that
    contain all words of a phrase somewhere."""

    def may(lower: Column) -> Column:
        return reduce(or_, [reduce(and_, [F.contains(lower, F.lit(w)) for w in p.split()]) for p in phrases])

    return F.exists(F.array(F.lower(text)), may) & text.rlike(phrase_pattern(*phrases))


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{WORD_SIGN}+")).cast("long")


def named_licences(text: Column, phrases: Mapping[str, str] = PHRASES) -> Column:
    """Array of (start, label) for every place of a phrase; start in code points."""
    def places(phrase: str, label: str) -> Column:
        return F.transform(find_all(text, phrase_pattern(phrase)), lambda m: F.struct(
            m["start"].alias("start"), F.lit(label).alias("label")))

    return F.when(holds_phrase(text, *phrases), F.concat(
        *[places(p, label) for p, label in phrases.items()])).otherwise(
        F.array().cast("array<struct<start:long,label:string>>"))


def word_index(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(word, notice, place, rarity): the notices' words with their inverse document frequency,
    counted over all documents."""
    spark = docs.sparkSession
    places = [(word, i, k) for i, (_, text, _) in enumerate(NOTICES)
              for k, word in enumerate(text.lower().split()) if word not in COMMON]
    index = spark.createDataFrame(places, "word string, notice int, place int")
    found = F.array_distinct(F.transform(
        F.regexp_extract_all(F.col(text_column), F.lit(phrase_pattern(*{w for w, *_ in places})), F.lit(0)),
        F.lower))
    seen = docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    total = docs.count()
    return index.join(seen, "word", "left").select("word", "notice", "place", F.log(
        (total + 1) / (F.coalesce("docs", F.lit(0)) + 0.5)).alias("rarity"))


def scan_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  least_score: float = 0.7) -> DataFrame:
    """Every row with ``licences`` (distinct sorted labels) and ``licence_score``, the largest
    share of a notice's weight that was found in place (0 to 1)."""
    index = materialize(word_index(docs, text_column))
    text = F.col(text_column)
    keys = [phrase_pattern(key) for _, _, key in NOTICES]
    words = F.transform(F.regexp_extract_all(text, F.lit(f"{WORD_SIGN}+"), F.lit(0)), F.lower)
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for _, t, _ in NOTICES for w in t.lower().split()}
                                                    - COMMON)])
    hits = let(words, lambda ws: F.filter(
        F.transform(ws, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
        lambda x: F.array_contains(vocabulary, x["word"])))
    suspects = docs.filter(holds_phrase(text, *sorted({key for _, _, key in NOTICES}))).select(
        F.col(id_column).alias("id"), F.array(*[text.rlike(k) for k in keys]).alias("has_key"),
        F.inline(hits))

    weights = index.groupBy("notice").agg(F.sum("rarity").alias("weight"))
    labels = F.array(*[F.lit(label) for label, *_ in NOTICES])
    rarest = Window.partitionBy("id", "notice").orderBy(F.desc("rarity"), "word")
    votes = (suspects.join(index, "word").filter(F.get("has_key", "notice"))
             .withColumn("anchor", F.dense_rank().over(rarest) <= ANCHORS)
             .groupBy("id", "notice", (F.col("at") - F.col("place")).alias("start"))
             .agg(F.sum("rarity").alias("found"), F.bool_or("anchor").alias("anchored")).filter("anchored"))
    found = (votes.join(weights, "notice").withColumn("score", F.least(F.lit(1.0), F.col("found") / F.col("weight")))
             .filter(F.col("score") >= least_score).groupBy("id")
             .agg(F.sort_array(F.collect_set(F.get(labels, "notice"))).alias("licences"),
                  F.max("score").alias("licence_score")))
    rows = pack(docs, own=F.col(id_column)).join(found, F.col("own").eqNullSafe(F.col("id")), "left")
    rows = rows.withColumns({"licences": F.coalesce("licences", F.array().cast("array<string>")),
                             "licence_score": F.coalesce("licence_score", F.lit(0.0))})
    return unpack(rows, docs, "licences", "licence_score")
