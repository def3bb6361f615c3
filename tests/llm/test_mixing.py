import math
import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from coverroute.llm import jobs, mixing
from coverroute.llm.sharding import uniform
from tests.llm import texts


def test_capped_targets_share_the_excess():
    got = mixing.capped_targets({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 1, "c": 2}, 210, 3)
    assert got == pytest.approx({"a": 30, "b": 60, "c": 120})
    assert mixing.capped_targets({}, {}, 0, 3) == {}


def test_sources_come_near_their_targets(spark, tmp_path):
    data = texts.rows(n=400)
    folder = texts.write(spark, tmp_path, data)
    got = texts.by_id(jobs.mix_documents_job(spark, folder))
    assert len(got) == len(data)
    taken, largest = defaultdict(int), defaultdict(int)
    for doc_id, text, _, source, _ in data:
        r = got[doc_id]
        words = len([w for w in __import__("re").split(r"[\x20\x09-\x0D]+", text or "") if w])
        assert r["size"] == words and r.taken in {0, words, 2 * words, 3 * words}
        taken[source, r.target] += r.taken
        largest[source] = max(largest[source], words)
    assert all(abs(t - target) <= largest[source] / 2 + 1 for (source, target), t in taken.items())
    again = texts.by_id(jobs.mix_documents_job(spark, folder))
    assert {k: r.taken for k, r in got.items()} == {k: r.taken for k, r in again.items()}


def test_heavier_documents_are_taken_first(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'s' as source", "1 as size",
                                        "if(id % 2 = 0, 9.0, 1.0) as w", "7 as copies")
    mixed = mixing.mix_sources(docs, {"s": 1000}, weight=F.col("w"))
    counts = {r.w: r.n for r in mixed.filter("copies = 1").groupBy("w").agg(
        F.count("*").alias("n")).collect()}
    assert sum(counts.values()) == 1000 and counts[9] > 5 * counts[1]
    assert mixing.mix_sources(docs.limit(0), {"s": 10}).count() == 0
    assert mixing.mix_sources(docs, {}).agg(F.sum("copies")).first()[0] == 0


def test_selection_equals_sorting_all_keys(spark):
    """The sample of a source is the head of all its documents in key order."""
    rng = random.Random(12)
    rows = [(i, rng.choice(["a", "a", "b", None]), rng.choice([None, 0, 1, 5, 40, 300]), rng.choice([0.1, 1.0, 4.0]))
            for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, w double")
    targets = {"a": 21_000.0, "b": 100_000.0, None: 17.0}
    got = {r.doc_id: r.copies for r in mixing.mix_sources(docs.repartition(7), targets, weight=F.col("w")).collect()}
    draws = {r.doc_id: r.u for r in docs.select("doc_id", uniform(F.lit(0), F.col("doc_id")).alias("u")).collect()}
    for source, target in targets.items():
        mine = sorted((-math.log(draws[i]) / w, i, size or 0) for i, s, size, w in rows if s == source)
        total = sum(size for *_, size in mine)
        epochs, rest = divmod(target, total)
        sums = list(accumulate(size for *_, size in mine))
        fits = [k for k, (*_, size) in enumerate(mine) if sums[k] - size / 2 <= rest]
        assert [got[i] for _, i, _ in mine] == [epochs + (k <= fits[-1]) for k in range(len(mine))], source
        assert 0 < len(fits) < len(mine)
