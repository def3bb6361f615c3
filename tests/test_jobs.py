"""Model and pipeline jobs without reference SQL: held-out accuracy, scoring consistency,
loader bookkeeping and a restartable run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coverroute.plans import modeling, runs
from coverroute.plans.frames import model_frame
from coverroute.sources import loaders
from coverroute.sources.tables import read_table


@pytest.fixture(scope="module")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def test_fitted_models_beat_the_constant_on_held_out_plays(spark, medium_dir, tmp_path):
    frame = model_frame(read_table(spark, medium_dir, "play_by_play"),
                        read_table(spark, medium_dir, "skill_position_players"))
    result = {r["model"]: r for r in modeling.holdout_evaluation(frame, str(tmp_path)).collect()}
    assert set(result) == {"base", "coverage", "constant"}
    assert result["base"]["log_loss"] < result["constant"]["log_loss"]
    assert result["coverage"]["log_loss"] < result["constant"]["log_loss"]
    # the constant's loss is the plain cross-entropy of 0.67 over the held-out rows
    test_rows = modeling.train_test_split(modeling.fitted_rows(frame)).filter("NOT is_train")
    assert test_rows.count() == result["constant"]["test_rows"]
    want = test_rows.agg(F.avg(
        -(F.col("success") * F.log(F.lit(0.67)) + (1 - F.col("success")) * F.log(F.lit(0.33)))
    )).collect()[0][0]
    assert result["constant"]["log_loss"] == pytest.approx(want, rel=1e-12)


def test_scored_plays_keep_every_row_with_probabilities(spark, small_dir):
    frame = model_frame(read_table(spark, small_dir, "play_by_play"),
                        read_table(spark, small_dir, "skill_position_players"))
    scored, base, _ = modeling.scored_plays(frame)
    assert scored.count() == frame.count()
    bad = scored.filter(~F.col("pred").between(0, 1) | ~F.col("pred_coverage").between(0, 1))
    assert bad.count() == 0
    again = base.transform(frame, "p", new_levels="zero").select("GameID", "EventID", "PlayerId", "p")
    diff = scored.join(again, ["GameID", "EventID", "PlayerId"]) \
        .filter(F.abs(F.col("pred") - F.col("p")) > 1e-12)
    assert diff.count() == 0


@pytest.mark.parametrize("table", ["play_by_play", "game_info", "player_total_points"])
def test_loaders_keep_or_quarantine_every_row(spark, odd_dir, tmp_path, table):
    raw = spark.read.parquet(f"{odd_dir}/{table}.parquet")
    clean_path, bad_path = str(tmp_path / "clean"), str(tmp_path / "bad")
    load = {"play_by_play": loaders.load_play_by_play, "game_info": loaders.load_game_info,
            "player_total_points": loaders.load_player_total_points}[table]
    load(raw, clean_path, bad_path)
    clean = spark.read.parquet(clean_path)
    bad = spark.read.parquet(bad_path)
    assert bad.filter(F.col(loaders.RULE).isNull()).count() == 0
    if table == "play_by_play":
        assert clean.count() + bad.count() == raw.count()
    else:
        # exact repeats collapse to one kept row
        assert clean.count() + bad.count() <= raw.count()
        assert clean.count() + bad.count() >= raw.distinct().count()
    if table == "game_info":
        assert clean.select("GameID").distinct().count() == clean.count()


def test_analysis_run_resumes_without_redoing_outputs(spark, small_dir, tmp_path):
    root = str(tmp_path / "run")
    first = {r["output"]: r["rows"] for r in runs.season_analysis_run(spark, small_dir, root).collect()}
    assert {"scored_plays", "coe_leaderboard", "holdout_evaluation"} <= set(first)
    marker = runs.Run(spark, root).marker("coe_leaderboard")
    stamp = spark.read.parquet(marker).inputFiles()
    second = {r["output"]: r["rows"] for r in runs.season_analysis_run(spark, small_dir, root).collect()}
    assert second == first
    assert spark.read.parquet(marker).inputFiles() == stamp


def test_coverage_model_leaderboard_matches_pandas(spark, small_dir):
    frame = model_frame(read_table(spark, small_dir, "play_by_play"),
                        read_table(spark, small_dir, "skill_position_players"))
    scored, _, _ = modeling.scored_plays(frame)
    pdf = scored.select("CoverageScheme", "route_category", "success", "pred",
                        "pred_coverage").toPandas()
    got = modeling.coverage_model_coe_leaderboard(spark.createDataFrame(pdf), min_n=5).toPandas()
    rows = pdf[pdf["success"].notna()].assign(
        b=lambda d: d["success"] - d["pred"], c=lambda d: d["success"] - d["pred_coverage"])
    want = rows.groupby(["CoverageScheme", "route_category"]).agg(
        n=("b", "size"), coe_base=("b", "mean"), coe_coverage=("c", "mean")).reset_index()
    want = want[want["n"] >= 5].sort_values(["coe_coverage", "CoverageScheme", "route_category"],
                                            ascending=[False, True, True])
    got = got.sort_values("rank")
    assert list(got["rank"]) == list(range(1, len(want) + 1))
    assert list(zip(got["CoverageScheme"], got["route_category"])) == \
        list(zip(want["CoverageScheme"], want["route_category"]))
    assert got["coe_base"].to_numpy() == pytest.approx(want["coe_base"].to_numpy(), abs=1e-12)
    assert (got["coe_base"] - got["coe_coverage"]).to_numpy() == \
        pytest.approx(got["absorbed"].to_numpy(), abs=1e-15)


def test_player_rows_are_checked_by_play_key_alone(spark, small_dir, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(loaders, "materialize", lambda df: written.append(df.columns) or df)
    plays = read_table(spark, small_dir, "play_by_play")
    good = read_table(spark, small_dir, "skill_position_players").join(
        plays.select("GameID", "EventID"), ["GameID", "EventID"], "left_semi").limit(20).localCheckpoint()
    one = good.limit(1)
    # made-up rows, each breaking one rule
    bad = {"missing_key": one.withColumn("EventID", F.lit(None).cast("long")),
           "unknown_play": one.withColumn("GameID", F.lit(-1).cast("long")), "bad_flag": one.withColumn("Target", F.lit(7))}
    raw = good
    for rows in bad.values():
        raw = raw.unionByName(rows.select(good.columns))
    clean = loaders.load_skill_position_players(raw, plays, f"{tmp_path}/clean", f"{tmp_path}/bad")
    assert clean.exceptAll(good.select(clean.columns)).count() == 0 and clean.count() == 20
    assert sorted(r[loaders.RULE] for r in spark.read.parquet(f"{tmp_path}/bad").collect()) == sorted(bad)
    assert written == [["GameID", "EventID"]]
