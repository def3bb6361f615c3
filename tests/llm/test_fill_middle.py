import hashlib
import re

import numpy as np

from coverroute.llm import fill_middle, jobs
from tests.llm import texts

MARKED = ["a <P> b", "x<S>", "<M>", "<<P", "P> S> word", "Zeile\nzwei ÀÉ ß, 東京!", "abc", "<", "ab<"]


def plain_result(doc_id, text):
    """The same, from a list of units."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted([h[0] % (len(units) + 1), h[1] % (len(units) + 1)])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_parts_and_round_trip_match_a_list_of_units(spark, tmp_path):
    data = texts.rows(extra=MARKED * 6)
    got = texts.by_id(jobs.fill_middle_job(spark, texts.write(spark, tmp_path, data)))
    assert len(got) == len(data)
    forms = set()
    for doc_id, text, *_ in data:
        n, form, prefix, middle, output = plain_result(doc_id, text)
        r = got[doc_id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}


def test_ranks_match_counting():
    rng = np.random.default_rng(1)
    for n in (0, 1, 63, 64, 65, 1000):
        symbols = rng.integers(0, 4, n).astype(np.uint8)
        index = fill_middle.WaveletMatrix(symbols, 2)
        places = np.arange(n + 1)
        for s in range(4):
            assert index.rank(s, places).tolist() == [int((symbols[:p] == s).sum()) for p in places]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "one two", 1), (None, None, 2), (4, "x", 3)],
                                 "doc_id long, text string, form int")
    out = fill_middle.rearrange(docs)
    assert out.columns == ["doc_id", "text", "units", "form", "prefix_chars", "middle_chars", "output"]
    assert out.count() == 3
    assert fill_middle.rearrange(docs.limit(0)).count() == 0
