import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from coverroute.llm import jobs
from coverroute.llm.exact_copies import drop_exact_copies, mark_exact_copies
from tests.llm import texts


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_groups_match_a_dictionary_of_texts(spark, tmp_path):
    data = texts.rows(extra=["one  two\nthree", "one two three", "one two\tthree"])
    got = texts.by_id(jobs.exact_copies_job(spark, texts.write(spark, tmp_path, data)))
    groups = defaultdict(list)
    for doc_id, text, *_ in data:
        groups[plain(text)].append(doc_id)
    assert len(got) == len(data)
    for doc_id, text, *_ in data:
        ids, r = groups[plain(text)], got[doc_id]
        assert (r.keep_id, r.group_size, r.kept) == (min(ids), len(ids), doc_id == min(ids))
        assert r.text_sha256 == hashlib.sha256(plain(text).encode()).hexdigest()


def test_a_hash_collision_does_not_merge_texts(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["aa", "bb", "aa", "c", "bb", "bb"])],
                                 "doc_id long, text string")
    marked = mark_exact_copies(docs, fingerprint=lambda t: F.length(t))
    assert {r.doc_id: (r.keep_id, r.group_size) for r in marked.collect()} == {
        0: (0, 2), 2: (0, 2), 1: (1, 3), 4: (1, 3), 5: (1, 3), 3: (3, 1)}


def test_dropping_leaves_one_row_per_text_and_all_columns(spark):
    docs = spark.createDataFrame(
        [(5, "x  y", 1, 1), (5, "x y", 2, 1), (7, "x y", 3, 1), (None, None, 4, 1), (None, "", 5, 1),
         (5, "other", 6, 1)], "doc_id long, text string, hash int, kept int")
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or -1, plain(r.text)) for r in left.collect()) == [
        (-1, ""), (5, "other"), (5, "x y")]
    assert drop_exact_copies(docs.limit(0)).count() == 0
