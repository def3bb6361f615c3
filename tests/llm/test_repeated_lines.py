import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from coverroute.llm import jobs, repeated_lines
from tests.llm import texts

BLANKS = " \t\n\x0b\x0c\r"
A_TO_Z = {c: c + 32 for c in range(65, 91)}
SHARED = ["This line stands in many documents", "Ähnlich ÉCRIT: a line with accents", "exactly twenty chars",
          "only nineteen chars"]


def plain_result(data):
    """(lines, dropped, text left) per document, from a dictionary of lines."""
    holders = defaultdict(set)
    for doc_id, text, *_ in data:
        for line in (text or "").split("\n"):
            holders[line.strip(BLANKS).translate(A_TO_Z)].add(doc_id)
    for doc_id, text, *_ in data:
        lines, left = (text or "").split("\n"), []
        for line in lines:
            key = line.strip(BLANKS).translate(A_TO_Z)
            if len(key) < 20 or len(holders[key]) < 3 or doc_id == max(holders[key]):
                left.append(line)
        yield doc_id, len(lines), len(lines) - len(left), "\n".join(left)


def shared_rows():
    extra = []
    for i in range(30):
        lines = [f"own line number {i} of a document", *SHARED[:1 + i % 4], "", SHARED[0].upper() + "\t "]
        extra.append("\n".join(lines * (1 + i % 3)))
    return texts.rows(extra=extra + ["two documents hold this line\n"] * 2)


def test_lines_left_match_a_dictionary_of_lines(spark, tmp_path):
    data = shared_rows()
    got = texts.by_id(jobs.repeated_lines_job(spark, texts.write(spark, tmp_path, data)))
    want = list(plain_result(data))
    assert len(got) == len(want) and any(dropped for _, _, dropped, _ in want)
    for doc_id, n, dropped, left in want:
        r = got[doc_id]
        assert (r.n_lines, r.n_dropped) == (n, dropped)
        assert r.kept_sha256 == hashlib.sha256(left.encode()).hexdigest()


def test_the_sketch_of_frequent_lines_changes_nothing(spark, monkeypatch):
    docs = spark.createDataFrame(shared_rows(), texts.SCHEMA)
    with_sketch = repeated_lines.mark_repeated_lines(docs).drop("lang")
    monkeypatch.setattr(repeated_lines, "NAMED", 1)
    one_named = repeated_lines.mark_repeated_lines(docs).drop("lang")
    assert with_sketch.exceptAll(one_named).count() == 0 and one_named.exceptAll(with_sketch).count() == 0


def test_odd_ids_and_clashing_columns(spark):
    line = "a line that three documents share"
    docs = spark.createDataFrame(
        [(None, line, 1), (None, line, 2), (5, line + "\nx", 3), (5, "y\n" + line, 4), (7, line, 5), (3, None, 6)],
        "doc_id long, text string, position int")
    out = repeated_lines.mark_repeated_lines(docs)
    left = {r.position: (r.n_lines, r.n_dropped, r.left) for r in out.withColumn(
        "left", repeated_lines.kept_text(F.col("text"), F.col("kept_lines"))).collect()}
    assert left == {1: (1, 1, ""), 2: (1, 1, ""), 3: (2, 1, "x"), 4: (2, 1, "y"), 5: (1, 0, line), 6: (1, 0, "")}
    assert repeated_lines.mark_repeated_lines(docs.limit(0)).count() == 0
