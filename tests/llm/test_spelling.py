import random
import re
from collections import Counter

from coverroute.llm import spelling
from tests.llm import texts


def near(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_result(words):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= 6).items() if c >= 5}
    forms, count = {}, {}
    for w in n:
        others = sorted((v for v in n if near(w, v)), key=lambda v: (-n[v], v))
        count[w] = len(others)
        forms[w] = others[0] if others and n[others[0]] >= 5 * n[w] else None
    for w in n:
        root = w
        while forms[root]:
            root = forms[root]
        yield w, n[w], count[w], forms[w], forms[w] and n[forms[w]], root


def made_up_words():
    rng = random.Random(4)
    words = ["window", "windows", "wondow", "wnidow", "windowsé", "élan-vital", "ÀÉÎÕÜß", "ÀÉÎÕÜ÷", "y" * 2500, "y" * 2501]
    for _ in range(120):
        word = "".join(rng.choice("abcé") for _ in range(rng.randint(6, 8)))
        words += [word, word[:3] + word[4:], word[:2] + "z" + word[3:]]
    return [w for i, w in enumerate(words) for _ in range(rng.choice([4, 5, 6, 30, 160, 900]))]


def collected(result):
    return sorted(tuple(r[c] for c in ("word", "n", "n_near", "form", "form_n", "root")) for r in result.collect())


def test_variants_match_comparing_all_words(spark, monkeypatch):
    words = made_up_words()
    table = spark.createDataFrame([(w,) for w in [*words, None, "", "short"]], "word string")
    want = sorted(plain_result(words))
    assert any(row[5] != row[3] for row in want if row[3])  # some chains have several steps
    assert collected(spelling.group_variants(table)) == want
    monkeypatch.setattr(spelling, "PART", 3)  # blocks in many parts
    assert collected(spelling.group_variants(table)) == want
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_every_pair_of_blocks_is_reached_once():
    both = spelling.SHIFTS[1:] + [-s for s in spelling.SHIFTS]
    assert len(set(both)) == len(both)


def test_words_are_whole_runs_of_letters(spark):
    data = texts.rows(extra=["Straße ÉLÈVE Élèves-Window x1window2 wind́ow"])
    got = Counter((r.id, r.word) for r in spelling.words_of(spark.createDataFrame(data, texts.SCHEMA)).collect())
    want = Counter()
    for doc_id, text, *_ in data:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            if len(run) >= 6:
                want[doc_id, run.translate({c: c + 32 for c in range(65, 91)})] += 1
    assert got == want
