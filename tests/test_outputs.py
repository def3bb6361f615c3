"""What jobs write: separate per data set, safe to resume, and never mistaken for missing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coverroute.operators.metrics import ranked_value, with_global_rank, with_rank
from coverroute.operators.stability import trend_band
from coverroute.plans import modeling, quality
from coverroute.plans.frames import clean_routes, model_frame
from coverroute.plans.runs import season_analysis_run_job
from coverroute.session import output_folder
from coverroute.sources.batches import read_batches, write_batch
from coverroute.sources.csv import read_charting_csv, write_charting_csv
from coverroute.sources.tables import read_table


def late_rows(spark, folder) -> int:
    frame = model_frame(read_table(spark, folder, "play_by_play"),
                        read_table(spark, folder, "skill_position_players"))
    return frame.filter("Week >= 10").count()


def test_results_of_two_data_sets_stand_side_by_side(spark, small_dir, odd_dir):
    splits = [modeling.train_test_split_job(spark, d) for d in (small_dir, odd_dir)]
    scored = [modeling.weekly_scoring_append_job(spark, d) for d in (small_dir, odd_dir)]
    assert all(s.count() > 0 for s in splits)
    assert [s.count() for s in scored] == [late_rows(spark, d) for d in (small_dir, odd_dir)]
    assert scored[0].filter("pred is null or pred <= 0 or pred >= 1").count() == 0


def test_half_saved_model_is_fitted_again(spark, small_dir, tmp_path):
    frame = model_frame(read_table(spark, small_dir, "play_by_play"),
                        read_table(spark, small_dir, "skill_position_players"))
    spark.createDataFrame([("all",)], "group string").write.parquet(f"{tmp_path}/model/fixed")
    assert modeling.stored_model(spark, f"{tmp_path}/model") is None
    scored = modeling.weekly_scoring_append(frame, read_table(spark, small_dir, "play_by_play"), str(tmp_path))
    assert scored.count() == frame.filter("Week >= 10").count()
    assert modeling.stored_model(spark, f"{tmp_path}/model") is not None


def test_unreadable_batches_are_an_error(spark, tmp_path):
    schema = spark.range(1).schema
    assert read_batches(spark, f"{tmp_path}/t", schema).count() == 0
    write_batch(spark.range(3), f"{tmp_path}/t", 0)
    (tmp_path / "t" / "batch=0" / "part-bad.parquet").write_bytes(b"made-up bytes, not a table")
    with pytest.raises(Exception):
        read_batches(spark, f"{tmp_path}/t", schema).collect()


def test_new_data_at_the_same_path_is_scored_afresh(spark, small_dir, odd_dir, tmp_path):
    folder = str(tmp_path / "data")
    for source in (small_dir, odd_dir):
        for table in ("play_by_play", "skill_position_players"):
            read_table(spark, source, table).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
        assert modeling.weekly_scoring_append_job(spark, folder).count() == late_rows(spark, source)


def test_equal_metrics_rank_by_label(spark):
    rows = [("b", 0.1 + 0.2), ("a", 0.3), ("c", 0.5), ("d", 0.1)] + [(f"z{i:03}", -i / 7) for i in range(200)]
    df = spark.createDataFrame(rows, "label string, value double").repartition(5)
    order = [ranked_value("value").desc(), F.col("label").asc()]
    whole = {r.label: r["rank"] for r in with_rank(df, order).collect()}
    assert [whole[x] for x in "cabd"] == [1, 2, 3, 4]
    assert {r.label: r["rank"] for r in with_global_rank(df, order).collect()} == whole


def test_quality_report_of_an_empty_load_is_all_zero(spark, small_dir):
    plays, players = (read_table(spark, small_dir, t).limit(0) for t in ("play_by_play", "skill_position_players"))
    assert {r["value"] for r in quality.chart_quality_report(plays, players).collect()} == {0}


def test_band_along_the_trend_line(spark):
    pairs = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 4.0)], "x double, y double")
    band = {r.point: r for r in trend_band(pairs, "x", "y", F.lit("made up")).collect()}
    assert sorted(band) == list(range(1, 81)) and band[80].x == 4
    assert [band[1].x, band[1].fit, band[1].low, band[1].high] == pytest.approx([1, 1.3, -2.115125, 4.715125])
    assert trend_band(pairs.limit(2), "x", "y", F.lit("made up")).count() == 0


def test_csv_fields_keep_line_breaks(spark, small_dir, tmp_path):
    texts = ['a\nb, "c"\r\nd', " outer ", "back\\slash", "NULL", None, "é\n\n"]
    plays = read_table(spark, small_dir, "play_by_play").limit(len(texts)).toPandas()
    plays["PlayDesc"] = texts
    schema = read_table(spark, small_dir, "play_by_play").schema
    df = spark.createDataFrame(plays[["GameID", "EventID", "PlayDesc"]], "GameID long, EventID long, PlayDesc string")
    write_charting_csv(df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                                   for c in schema.names]), f"{tmp_path}/csv", files=2)
    back = read_charting_csv(spark, f"{tmp_path}/csv", "play_by_play")
    assert sorted(r.PlayDesc or "" for r in back.collect()) == sorted(t or "" for t in texts)


def test_season_run_counts_equal_the_single_jobs(spark, odd_dir):
    counts = {r.output: r["rows"] for r in season_analysis_run_job(spark, odd_dir).collect()}
    assert counts["clean_routes"] == clean_routes(read_table(spark, odd_dir, "skill_position_players")).count()
    status = spark.read.parquet(f"{output_folder(spark, 'season_analysis_run', odd_dir)}/*/_models/base/status")
    assert status.first().status == "converged"


def test_category_with_only_completions_has_probability_one(spark):
    p = spark.createDataFrame([(1.0,), (0.0,), (0.25,)], "pred double")
    got = p.select(modeling.inverse_logit(modeling.log_odds("pred")).alias("p")).collect()
    assert [r.p for r in got] == pytest.approx([1, 0, 0.25])


def test_repeats_are_counted_without_moving_whole_rows(spark, small_dir):
    plays = read_table(spark, small_dir, "play_by_play").dropDuplicates(["GameID", "EventID"]).limit(3).localCheckpoint()
    players = read_table(spark, small_dir, "skill_position_players").limit(0)
    one = plays.limit(1)
    # made-up versions: the same text in two different columns, each beside a null, and one exact copy
    left = one.withColumns({"ThrowDepth": F.lit("x"), "Shotgun": F.lit(None).cast("string")})
    right = one.withColumns({"ThrowDepth": F.lit(None).cast("string"), "Shotgun": F.lit("x")})
    report = quality.chart_quality_report(plays.union(left).union(right).union(right), players)
    found = {r.check: r.value for r in report.collect()}
    assert [found[f"pbp_{c}"] for c in ("rows", "exact_repeats", "plays", "corrected_plays")] == [6, 1, 3, 1]
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not any("PlayDesc" in line for line in plan.splitlines() if "Exchange" in line)
