"""Streams: their state stays small in number of parts and leaves the session's settings alone."""

from __future__ import annotations

from coverroute.sources.tables import read_table
from coverroute.streaming.charting import pass_counts_stream, read_pass_counts


def test_state_partitions_follow_the_cores(spark, small_dir, tmp_path):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    read_table(spark, small_dir, "play_by_play").write.parquet(f"{tmp_path}/source")
    spark.conf.set(name, "200")
    try:
        pass_counts_stream(spark, f"{tmp_path}/source", f"{tmp_path}/table", f"{tmp_path}/checkpoint")
        assert spark.conf.get(name) == "200"
    finally:
        spark.conf.set(name, before)
    parts = [p for p in (tmp_path / "checkpoint" / "state" / "0").iterdir() if p.name.isdigit()]
    assert 0 < len(parts) <= max(16, 2 * spark.sparkContext.defaultParallelism)
    attempts = read_table(spark, small_dir, "play_by_play").filter("Attempt = '1'").count()
    assert read_pass_counts(spark, f"{tmp_path}/table").selectExpr("sum(attempts)").first()[0] == attempts
