import random
from itertools import product
from math import prod

import pyarrow as pa

from coverroute.llm import jobs
from coverroute.llm.quality_model import ABSTAIN, ACCEPT, REJECT, RULES, classify_quality, estimate_labels, vote_patterns
from tests.llm import texts


def spoil(text, rng):
    """Made-up junk: marked-up words, shouting, one word over and over, table rows."""
    words = text.split()
    return rng.choice([
        lambda: " ".join(w + rng.choice(["###", "***", "%%%"]) for w in words),
        lambda: " ".join(w.upper() + "!!" for w in words),
        lambda: " ".join(w for w in words[:8] for _ in range(15)),
        lambda: " | ".join(w.strip(".,") for w in words)])()


def test_junk_is_found_without_labels(spark):
    rng = random.Random(8)
    data = []
    for i in range(600):
        text = texts.prose(i, rng.randint(15, 150))
        bad = i % 6 == 0
        data.append((i, spoil(text, rng) if bad else text, not bad))
    docs = spark.createDataFrame(data, "doc_id long, text string, quality boolean")
    got = classify_quality(docs.withColumnRenamed("quality", "good")).collect()
    assert sum(r.accepted and not r.good for r in got) <= 5
    assert sum(r.good and not r.accepted for r in got) <= 5


def test_verdicts_do_not_depend_on_table_size(spark):
    rng = random.Random(5)
    data = []
    for i in range(300):
        words = texts.prose(i, 60).split()
        marked = rng.choice([0, 0, 0, 0, 5, 10, 20, 40])  # from clean to mostly marked up
        data.append((i, " ".join(w + "##" * (k < marked) for k, w in enumerate(words))))
    docs = spark.createDataFrame(data, "doc_id long, text string")
    many = docs.crossJoin(spark.range(20).select("id")).drop("id")
    once, often = ({r.doc_id: r for r in classify_quality(d, sample_size=100).collect()} for d in (docs, many))
    assert {i: r.accepted for i, r in once.items()} == {i: r.accepted for i, r in often.items()}
    assert max(abs(once[i].quality - often[i].quality) for i in once) < 0.01


def test_variety_is_judged_over_the_whole_text():
    varied = " ".join(f"word{i}" for i in range(300))
    cycle = "one short phrase again and "
    data = [varied + " " + cycle * 1000, cycle * 50 + varied * 20, varied, cycle * 60, "", "one two", cycle * 41]
    place = len(RULES) - 1 - list(RULES).index("variety")
    votes = [int(p) // 3 ** place % 3 for p in vote_patterns(pa.array(data)) if p >= 0]
    assert votes == [REJECT, ACCEPT, ACCEPT, REJECT, ACCEPT, REJECT]


def test_odd_rows_have_a_verdict(spark, tmp_path):
    data = texts.rows()
    got = texts.by_id(jobs.quality_job(spark, texts.write(spark, tmp_path, data)))
    assert len(got) == len(data)
    for doc_id, text, *_ in data:
        if not (text or "").strip(" \n\t"):
            assert got[doc_id].quality == 0 and not got[doc_id].accepted
    good_only = spark.createDataFrame([(1, texts.prose(1, 60)), (2, None)], "doc_id long, text string")
    assert {r.doc_id: r.accepted for r in classify_quality(good_only).collect()} == {1: True, 2: False}
    assert classify_quality(good_only.limit(0)).count() == 0


def test_estimated_labels_equal_those_of_the_true_accuracies():
    """Vote counts drawn from heuristics of known accuracy give the labels that Bayes' rule gives with
    these accuracies, though the estimation never sees them."""
    rng = random.Random(6)
    good_share = 0.8
    # made-up chances of each vote for good and for bad documents
    votes = [({ACCEPT: a, REJECT: 0.02, ABSTAIN: 0.98 - a}, {ACCEPT: 0.1, REJECT: r, ABSTAIN: 0.9 - r})
             for a, r in ((rng.uniform(0.5, 0.9), rng.uniform(0.3, 0.8)) for _ in RULES)]
    counts, want = {}, {}
    for pattern in product((REJECT, ACCEPT, ABSTAIN), repeat=len(RULES)):
        good, bad = (share * prod(v[side][x] for v, x in zip(votes, pattern))
                     for side, share in ((0, good_share), (1, 1 - good_share)))
        key = sum(x * 3 ** i for i, x in enumerate(pattern))
        counts[key], want[key] = round((good + bad) * 10**8), good / (good + bad)
    got = estimate_labels(counts)
    total = sum(counts.values())
    assert sum(n * abs(got[k] - want[k]) for k, n in counts.items()) / total < 0.002
    assert abs(sum(n * got[k] for k, n in counts.items()) / total - good_share) < 0.002
