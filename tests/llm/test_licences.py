import random
import re
from collections import defaultdict

import pytest

from coverroute.llm import jobs
from coverroute.llm.licences import ANCHORS, NOTICES, PHRASES, scan_licences, word_index
from tests.llm import texts

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SAMPLES = ["Released under the MIT License.", "cc-by-nc CC BY NC under THE (mit) license!", "accc by nc",
           "apache license, version 20", "Apache License; Version 2.0\n\nunder the mit licenseé", "cc by nc by nc"]


def base(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), places


def test_phrases_match_plain_python(spark, tmp_path):
    data = texts.rows(extra=SAMPLES)
    got = texts.by_id(jobs.licence_labels_job(spark, texts.write(spark, tmp_path, data)))
    assert len(got) == len(data)
    for doc_id, text, *_ in data:
        r, (n, places) = got[doc_id], base(text)
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base) == (n, len(places)), text
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_rows_repeating_an_id_keep_their_own_places(spark, tmp_path):
    data = [(1, "cc by nc and cc by nc"), (1, "a b under the mit license"), (1, "none"), (None, "x cc by nc"), (None, None),
            (2, "")]
    folder = texts.write(spark, tmp_path, [(i, text, "en", "a", 0) for i, text in data])
    got = sorted(map(repr, (tuple(r)[1:5] for r in jobs.licence_labels_job(spark, folder).select(
        "labels", "n_words", "n_base", "first_word", "last_word").collect())))
    want = []
    for _, text in data:
        n, places = base(text)
        starts = [i for i, _ in places]
        want.append((n, len(places), min(starts, default=None), max(starts, default=None)))
    assert got == sorted(map(repr, want))


def test_the_join_moves_no_texts(spark, tmp_path, capsys):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        jobs.licence_labels_job(spark, texts.write(spark, tmp_path, texts.rows())).explain("formatted")
    finally:
        spark.conf.set(name, before)
    moved = re.findall(r"\) Exchange *\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert any("n_words#" in columns for columns in moved)
    assert not any(re.search(r"\b(text|row)#", columns) for columns in moved)


def test_notices_are_found_by_their_wording(spark):
    notices = {
        1: ("x y z. This work is licensed under the GNU General Public License, version 3. More", ["gpl"]),
        2: ("Permission is hereby granted, free of charge, to any person obtaining a copy of this\n"
            "software and associated documentation files, to deal in the Software without restriction", ["mit"]),
        3: ("gnu general public license", []), 4: ("version license gnu work public general", []),
        5: (texts.prose(3, 200), []), 6: (None, [])}
    docs = spark.createDataFrame([(i, t) for i, (t, _) in notices.items()], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in scan_licences(docs).collect()}
    assert found == {i: labels for i, (_, labels) in notices.items()}
    assert scan_licences(docs.limit(0)).count() == 0


def test_every_notice_of_a_long_list_is_found(spark):
    everything = "\n\n".join(f"{text}.\n{texts.prose(i, 30)}" for i, (_, text, _) in enumerate(NOTICES))
    docs = spark.createDataFrame([(1, everything), (2, texts.prose(50, 80))], "doc_id long, text string")
    found = {r.doc_id: (r.licences, r.licence_score) for r in scan_licences(docs).collect()}
    assert found[1][0] == sorted({label for label, *_ in NOTICES}) and found[1][1] > 0.999
    assert found[2] == ([], 0)


def test_scores_match_plain_votes(spark):
    """Notices with words left out or moved, against votes counted place by place."""
    rng = random.Random(11)
    rows = []
    for i in range(60):
        _, notice, key = NOTICES[i % len(NOTICES)]
        words = [w for w in notice.split() if w.lower() in key.split() or rng.random() > rng.choice([0, 0.1, 0.4])]
        if i % 4 == 3:
            words.insert(rng.randrange(len(words)), "really")
        rows.append((i, f"{texts.prose(i, 20)} {' '.join(words)} {texts.prose(i + 99, 20)} {rng.choice(notice.split())}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = defaultdict(list)
    for r in word_index(docs).collect():
        index[r.notice].append((r.word, r.place, r.rarity))
    scores = {}
    for i, text in rows:
        words = re.findall(WORD, text.lower())
        for n, entries in index.items():
            if NOTICES[n][2] not in " ".join(words):
                continue
            present = sorted({(-rarity, w) for w, _, rarity in entries if w in words})[:ANCHORS]
            starts = {at - place for w, place, _ in entries if (w in {a for _, a in present})
                      for at, x in enumerate(words) if x == w}
            whole = sum(rarity for *_, rarity in entries)
            scores[i, n] = max(sum(rarity for w, place, rarity in entries if 0 <= start + place < len(words)
                                   and words[start + place] == w) for start in starts) / whole
    for r in scan_licences(docs).collect():
        good = {n: x for (i, n), x in scores.items() if i == r.doc_id and x >= 0.7}
        assert r.licences == sorted({NOTICES[n][0] for n in good}), r
        assert r.licence_score == pytest.approx(max(good.values(), default=0))
    best = [max(x for (i, _), x in scores.items() if i == k) for k in {i for i, _ in scores}]
    assert min(best) < 0.7 < max(best)
