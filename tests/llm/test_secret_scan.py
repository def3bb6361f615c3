import hashlib
import random
import re
from collections import Counter, defaultdict
from math import erfc, sqrt

import pytest
from pyspark.sql import functions as F

from coverroute.llm import jobs, secret_scan
from coverroute.llm.secret_scan import (BASE32_SIGNS, BASE64_SIGNS, BINS_PER_DECADE, HEX_SIGNS, randomness,
                                        ruled_out_levels, scan_secrets)
from tests.llm import texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)

# Made-up credentials, for these tests only.
SAMPLES = [
    "login password=hunter2hunter2 and token: abc", "token: token: abcdefgh", 'API_KEY = "zz.yy-xx_1"',
    "AKIA" + "ABCD1234EFGH5678" + " AKIASHORT", "😀 é " + "0123456789abcdef" * 3 + "é", "PassWord:'a b'",
    "secret=secret=secret=abcdef, apikey:   q1w2e3r4", "ab" * 11 + " " + "ab" * 12,
]


def base(text):
    text = text or ""
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def test_known_forms_match_plain_python(spark, tmp_path):
    data = texts.rows(extra=SAMPLES)
    got = texts.by_id(jobs.secret_spans_job(spark, texts.write(spark, tmp_path, data)))
    assert len(got) == len(data)
    for doc_id, text, *_ in data:
        want, r = base(text), got[doc_id]
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
        assert [r.n_assign, r.n_access, r.n_hex] == [
            sum(s[0] == k for s in want) for k in ("assign", "access", "hex")]
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_random_strings_stand_out_from_long_words(spark):
    rng = random.Random(5)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["7" + "".join(rng.choices(signs, k=rng.randint(30, 60))) for _ in range(200)]
    paths = ["/".join(rng.choices(["home", "user", "data", "config", "table", "index"], k=7)) + "/2024"
             for _ in range(800)]
    docs = spark.createDataFrame(
        [(i, f"see {s} there") for i, s in enumerate(keys + paths)] + [(5000, None)],
        "doc_id long, text string")
    found = {r.doc_id for r in scan_secrets(docs).filter("size(secrets) > 0").collect()}
    assert sum(i < 200 for i in found) >= 190
    assert sum(i >= 200 for i in found) <= 8
    assert scan_secrets(docs.limit(0)).count() == 0


def plain_randomness(string, alphabet):
    """Frequencies, runs between the alphabet's halves and serial correlation, by their definitions."""
    def beyond(z):
        return erfc(z / sqrt(2)) / 2

    k, n = len(alphabet), len(string)
    chi = sum((string.count(c) - n / k) ** 2 / (n / k) for c in alphabet)
    spread = 2 / (9 * (k - 1))
    frequencies = beyond(((chi / (k - 1)) ** (1 / 3) - 1 + spread) / sqrt(spread))
    values = [alphabet.index(c) - (k - 1) / 2 for c in string]
    high = sum(v > 0 for v in values)
    low = n - high
    runs = 1 + sum((a > 0) != (b > 0) for a, b in zip(values, values[1:]))
    variance = 2 * high * low * (2 * high * low - n) / (n * n * (n - 1))
    by_runs = 2 * beyond(abs(runs - 1 - 2 * high * low / n) / sqrt(max(variance, 1e-9)))
    product = sum(a * b for a, b in zip(values, values[1:]))
    serial = 2 * beyond(abs(product) / ((k * k - 1) / 12 * sqrt(n - 1)))
    return min(1, 3 * min(frequencies, by_runs, serial))


def test_the_three_tests_match_plain_python(spark):
    rng = random.Random(9)
    rows = []
    for alphabet in (HEX_SIGNS, BASE32_SIGNS, BASE64_SIGNS):
        for n in (24, 40, 100):
            some = [rng.choices(alphabet, k=n), rng.choices(alphabet[:5], k=n), sorted(rng.choices(alphabet, k=n)),
                    [alphabet[i % 2 * (len(alphabet) - 1)] for i in range(n)], alphabet[:1] * n]
            rows += [("".join(s), alphabet) for s in some]
    df = spark.createDataFrame(rows, "s string, a string").select("s", "a", randomness(F.col("s"), F.col("a")).alias("p"))
    for r in df.collect():
        assert r.p == pytest.approx(plain_randomness(r.s, r.a), abs=2e-6), r


def test_limits_keep_the_share_of_false_finds(spark):
    rng = random.Random(4)
    strings = ["7" + "".join(rng.choices(signs, k=rng.randint(24, 60))) for _ in range(1500)
               for signs in [rng.choice([BASE64_SIGNS, HEX_SIGNS, "ab1", "home/dat0"])]]
    docs = spark.createDataFrame([(f"{a} and {b}",) for a, b in zip(strings[::2], strings[1::2])], "text string")
    levels = defaultdict(Counter)
    for r in docs.select(F.explode(secret_scan.tested_strings(F.col("text"))).alias("x")).select("x.*").collect():
        levels[r.family][r.level] += 1
    want = {}
    for family, counts in levels.items():
        total = sum(counts.values())
        for level in sorted(counts):
            if 10 ** (level / BINS_PER_DECADE) * total <= 0.01 * sum(n for x, n in counts.items() if x <= level):
                want[family] = level
    assert ruled_out_levels(docs, "text", 0.01) == want and want
