import random
import re

import numpy as np

from coverroute.llm import jobs
from coverroute.llm.components import connected_components
from coverroute.llm.jaccard_join import (_bit_table, _different_lists, _outside_main_group, _place, drop_near_copies,
                                         similar_groups)
from tests.llm import texts


def shingles(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(data):
    sets = {d[0]: shingles(d[1]) for d in data}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[:k]:
            both = len(sets[i] & sets[j])
            if sets[i] and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both) and both:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited(text, rng, share):
    words = text.split(" ")
    for _ in range(max(1, int(len(words) * share))):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_brute_force(spark, tmp_path):
    rng = random.Random(2)
    extra = ["one two", "One TWO", "one two three", "a b c d e", "a b c d e f"]
    for seed in range(12):  # chains and clusters of edited copies around the threshold
        text = texts.prose(500 + seed, rng.randint(20, 200))
        for _ in range(8):
            extra.append(edited(text, rng, rng.choice([0.005, 0.02, 0.03, 0.05])))
            text = extra[-1] if seed % 2 else text
    shared = texts.prose(77, 40)
    extra += [f"{shared} {texts.prose(900 + i, 60)}" for i in range(30)]
    data = texts.rows(extra=extra)
    got = texts.by_id(jobs.similar_documents_job(spark, texts.write(spark, tmp_path, data)))
    want = brute_force(data)
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == want
    assert 10 < len({c for _, c in want.values()}) < len(data) - 40


def test_one_of_each_group_stays(spark):
    base = texts.prose(1, 200)
    rows = [(9, base, 1), (4, base + " end", 2), (6, texts.prose(2, 50), 3), (None, None, 4), (7, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    left = drop_near_copies(docs)
    assert left.columns == docs.columns and {r.n for r in left.collect()} == {2, 3, 4, 5}
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(50, 49)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(11, 41)}, **{i: 100 for i in range(101, 130)}, 50: 49}


def test_texts_without_an_id_are_linked(spark):
    text = texts.prose(5, 80)
    docs = spark.createDataFrame([(None, text + " one more end"), (7, text), (9, texts.prose(6, 80)), (None, "other words")],
                                 "doc_id long, text string")
    got = {(r.id, r.n_shingles): r.component_id for r in similar_groups(docs).collect()}
    assert sorted(v or -1 for v in got.values()) == [-1, 7, 7, 9]


def test_a_passage_shared_by_the_same_texts_is_one_list(spark):
    rows = [(shingle, key, 9, key) for shingle in range(50) for key in (1, 2, 3)]
    rows += [(60, 1, 9, 1), (60, 2, 9, 2), (70, 3, 9, 3)]
    lists = spark.createDataFrame(rows, "shingle long, key long, n long, root long")
    got = _different_lists(lists).collect()
    assert sorted((r.shingle, r.key) for r in got) == [(0, 1), (0, 2), (0, 3), (60, 1), (60, 2)]


def test_members_of_the_main_group_are_not_paired_with_each_other(spark):
    rows = [(1, key, 7) for key in range(100)] + [(1, 200, 8), (1, 201, 9), (2, 5, 7), (2, 200, 8), (2, 202, 8)]
    lists = spark.createDataFrame(rows, "shingle long, key long, root long")
    assert sorted((r.shingle, r.key) for r in _outside_main_group(lists).collect()) == [(1, 200), (1, 201), (2, 5)]


def test_the_table_holds_the_bits_of_its_values(spark):
    table = _bit_table(spark.createDataFrame([(None,), (5,), (2**60,)], "id long"), "id")
    assert int(np.unpackbits(table).sum()) == 3
    places = spark.createDataFrame([(None,), (5,), (2**60,), (6,)], "id long").select(_place("id")).collect()
    assert [int(table[(p - 1) >> 3] >> ((p - 1) & 7)) & 1 for p, in places] == [1, 1, 1, 0]
