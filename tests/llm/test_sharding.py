import zlib
from collections import Counter
from math import comb, sqrt

from pyspark.sql import functions as F

from coverroute.llm import jobs
from coverroute.llm.sharding import (communication_matrix, hypergeometric, shuffle_into_shards,
                                     uniform, write_shards)
from tests.llm import texts


def test_shards_are_even_and_gapless(spark, tmp_path):
    data = texts.rows()
    got = jobs.shard_documents_job(spark, texts.write(spark, tmp_path, data)).collect()
    assert sorted(r.doc_id for r in got) == sorted(d[0] for d in data)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(slots.get(s, [])) for s in range(40)]
    assert max(sizes) - min(sizes) <= 1 and set(slots) <= set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    text = {d[0]: (d[1] or "").encode() for d in data}
    assert all((r.size, r.text_crc32) == (len(text[r.doc_id]) + 16, zlib.crc32(text[r.doc_id]))
               for r in got)


def test_matrix_has_exact_margins(spark):
    sizes = [5, 0, 17, 300, 1, 2000, 40]
    df = spark.createDataFrame(list(enumerate(sizes)), "part long, size long")
    got = {r.part: r.quota for r in communication_matrix(df, 6, seed=3).collect()}
    assert [sum(got[i]) for i in range(len(sizes))] == sizes
    columns = [sum(got[i][s] for i in got) for s in range(6)]
    assert sum(columns) == sum(sizes) and max(columns) - min(columns) <= 1
    assert all(q >= 0 for row in got.values() for q in row)


def test_draws_follow_the_hypergeometric_law(spark):
    draw = hypergeometric(F.lit(10), F.lit(5), F.lit(6), uniform(F.col("id")))
    counts = {r.x: r.n for r in spark.range(20_000).select(draw.alias("x")).groupBy("x").agg(
        F.count("*").alias("n")).collect()}
    for x in range(1, 6):
        share = comb(5, x) * comb(5, 6 - x) / comb(10, 6)
        assert abs(counts[x] / 20_000 - share) < 5 * (share / 20_000) ** 0.5
    assert sum(counts.values()) == 20_000


def test_several_sorted_pieces_and_files_keep_every_row(spark, tmp_path):
    rows = spark.range(1000).withColumns({"shard": F.lit("mine"), "row": F.col("id")})
    sharded = shuffle_into_shards(rows, 3, rows_per_sort=50)
    assert sharded.columns == ["id", "row", "shard", "slot"]
    slots = sharded.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"),
                                         F.countDistinct("slot").alias("distinct")).collect()
    assert sorted((r.n, r.last, r.distinct) for r in slots) == [(333, 332, 333)] * 2 + [(334, 333, 334)]
    write_shards(sharded, f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").select("id").distinct().count() == 1000
    assert shuffle_into_shards(rows.limit(0), 3).count() == 0


def test_places_are_as_uneven_as_in_a_uniform_shuffle(spark):
    """Where rows of one stretch of the input land: neither clustered nor dealt too evenly."""
    rows, shards, stretches, parts = 24_000, 6, 10, 5
    placed = shuffle_into_shards(spark.range(rows, numPartitions=7), shards, rows_per_sort=1000).collect()
    cells = Counter((r.id * stretches // rows, r.shard, r.slot * parts * shards // rows) for r in placed)
    expected = rows / (stretches * shards * parts)
    chi = sum((cells[i, s, k] - expected) ** 2 / expected
              for i in range(stretches) for s in range(shards) for k in range(parts))
    free = (stretches - 1) * (shards * parts - 1)
    assert abs(chi - free) < 4 * sqrt(2 * free)
