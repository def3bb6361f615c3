import random
import time

from pyspark.sql import functions as F

from coverroute.llm import spans
from coverroute.llm.personal_data import find_personal_data
from coverroute.llm.secret_scan import scan_secrets


def test_overlaps_match_comparing_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for n in (0, 1, 2, 5, 40, 200):
        cuts = sorted(rng.sample(range(1000), 2 * n))
        known = [(a, a + rng.randint(1, 12)) for a in rng.sample(range(1000), rng.choice([0, 3, n]))]
        rows.append((list(zip(cuts[::2], cuts[1::2])), known))
    kind = "array<struct<start:long,end:long>>"
    got = spark.createDataFrame(rows, f"a {kind}, b {kind}").select(
        "a", "b", spans.overlaps(F.col("a"), F.col("b")).alias("hit")).collect()
    for r in got:
        assert r.hit == [any(k.start < s.end and s.start < k.end for k in r.b) for s in r.a]


def test_a_text_full_of_matches_takes_seconds(spark):
    """Made-up log of 1.6 MB with 100,000 numbers and 20,000 addresses."""
    text = " ".join(f"{i:07}" + (f" a{i}@b.example.org" if i % 5 == 0 else "") for i in range(100_000))
    docs = spark.createDataFrame([(1, text), (2, "x" * 1_000_000 + " 1234567")], "doc_id long, text string")
    find_personal_data(docs.limit(0)).count()
    start = time.monotonic()
    personal = {r.doc_id: r.personal for r in find_personal_data(docs).collect()}
    assert sum(s.kind == "email" for s in personal[1]) == 20_000
    assert all(text[s.start:s.end].endswith("org") for s in personal[1] if s.kind == "email")
    assert {r.doc_id: len(r.secrets) for r in scan_secrets(docs).collect()}[2] == 0
    assert time.monotonic() - start < 60
