from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from coverroute.llm import jobs
from tests.llm import texts


def test_each_stage_keeps_clean_documents_and_the_columns(spark, tmp_path):
    clean = [texts.prose(1000 + i, 120) for i in range(60)]
    junk = [" ".join(w + "###" for w in texts.prose(i, 60).split()) for i in range(12)]
    data = texts.rows(extra=clean + junk + clean[:5] + [clean[7] + " one more end"])
    folder = texts.write(spark, tmp_path, data)
    docs = jobs.read_documents(spark, folder)
    columns, kept = docs.columns, []
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns, name
        kept.append(Counter(r.text for r in docs.collect()))
    good, exact, near, _ = kept
    assert all(good[t] for t in clean) and not any(good[t] for t in junk)
    assert max(exact.values()) == 1 and all(exact[t] for t in clean)
    assert all(near[t] for t in clean) and not near[clean[7] + " one more end"]
    coded = run(spark, folder)
    assert coded.filter("size(piece_ids) > 0").count() == coded.count() > 0


def test_empty_table(spark, tmp_path):
    assert run(spark, texts.write(spark, tmp_path, [])).count() == 0


def test_columns_named_like_working_columns_come_back_unchanged(spark, tmp_path):
    data = [(i, texts.prose(2000 + i, 120), "ab"[i % 2], -i) for i in range(60)]
    clashing = ["target", "size", "quality", "copies", "source_size", "row", "accepted", "id", "hash", "of"]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string, mark long").withColumns(
        {c: F.col("mark") for c in clashing})
    for name, stage in STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns, name
        rows = left.collect()
        assert rows and all(r[c] == -r.doc_id for r in rows for c in clashing), name
