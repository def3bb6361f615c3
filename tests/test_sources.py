"""Sources and tables: exact CSV round trips, order-independent play revisions, batch
commits."""

from __future__ import annotations

from pyspark.sql import functions as F

from coverroute.plans.revisions import (append_revisions, current_plays, read_current_plays,
                                        upsert_play_revisions)
from coverroute.sources.csv import read_charting_csv, write_charting_csv
from coverroute.sources.tables import PLAY_KEY, SKILL_POSITION_PLAYERS_SCHEMA, read_table


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_keeps_null_text_and_spaces(spark, odd_dir, tmp_path):
    players = read_table(spark, odd_dir, "skill_position_players")
    # made-up names for the test: a quote, a comma, the text NULL and a trailing space
    extra = spark.createDataFrame(
        [(1, 2, 3, 'O"Brien, Jr.', "WR", "WR", "NULL", "NULL", "Slant ", 0, 1, None, 0),
         (1, 2, 4, "NA", "TE", "TE", "L", "1", None, 1, 0, 0, 0),
         (1, 2, 5, None, "RB", "RB", "R", "2", "NULL", 0, 0, 0, 1)],
        SKILL_POSITION_PLAYERS_SCHEMA)
    table = players.unionByName(extra)
    path = str(tmp_path / "csv")
    write_charting_csv(table, path, files=3, reverse_columns=True)
    back = read_charting_csv(spark, path, "skill_position_players")
    assert back.columns == table.columns
    # the text "NA" cannot be told from a missing value in the feed's format; every other
    # value comes back exactly
    expected = table.withColumn("Name", F.when(F.col("Name") != "NA", F.col("Name")))
    assert same_rows(back, expected)


def test_current_plays_do_not_depend_on_batching(spark, odd_dir, tmp_path):
    plays = read_table(spark, odd_dir, "play_by_play")
    at_once = current_plays(plays)
    keys = at_once.select(*PLAY_KEY)
    assert keys.count() == keys.distinct().count()
    assert at_once.filter(F.col("GameID").isNull() | F.col("EventID").isNull()).count() == 0
    slot = F.abs(F.xxhash64("GameID", "EventID", "ChartedAt", "EPA")) % 3
    parts = [plays.filter(slot == i) for i in range(3)]
    forward, backward = str(tmp_path / "forward"), str(tmp_path / "backward")
    for i in range(3):
        append_revisions(parts[i], forward, i)
        append_revisions(parts[2 - i], backward, i)
    append_revisions(parts[0], backward, 3)     # merging a batch again changes nothing
    assert same_rows(read_current_plays(spark, forward), at_once)
    assert same_rows(read_current_plays(spark, backward), at_once)


def test_latest_charting_row_wins(spark, odd_dir, tmp_path):
    plays = read_table(spark, odd_dir, "play_by_play")
    result = upsert_play_revisions(spark, plays, str(tmp_path / "t"), batches=4)
    latest = plays.groupBy(*PLAY_KEY).agg(F.max("ChartedAt").alias("m")).dropna(subset=PLAY_KEY)
    joined = result.join(latest, PLAY_KEY)
    assert joined.filter(F.col("ChartedAt") != F.col("m")).count() == 0
    assert joined.count() == latest.count()


def test_new_data_at_the_same_place_replaces_the_old(spark, small_dir, odd_dir, tmp_path):
    for folder in (small_dir, odd_dir):
        plays = read_table(spark, folder, "play_by_play")
        assert same_rows(upsert_play_revisions(spark, plays, str(tmp_path / "t"), 3), current_plays(plays))


def test_replayed_batch_counts_once(spark, odd_dir, tmp_path):
    plays = read_table(spark, odd_dir, "play_by_play")
    root = str(tmp_path / "s")
    assert read_current_plays(spark, root).count() == 0
    append_revisions(plays.limit(50), root, 0)
    append_revisions(plays, root, 0)
    assert same_rows(read_current_plays(spark, root), current_plays(plays))


def test_a_late_correction_writes_only_its_own_rows(spark, odd_dir, tmp_path):
    plays = read_table(spark, odd_dir, "play_by_play").dropna(subset=PLAY_KEY)
    append_revisions(plays, str(tmp_path), 0)
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "batch=0").iterdir()}
    late = current_plays(plays).limit(1).withColumns({
        "ChartedAt": F.lit("2030-01-01").cast("timestamp"), "CoverageScheme": F.lit("made-up correction")})
    append_revisions(late, str(tmp_path), 1)
    assert before == {f: f.stat().st_mtime_ns for f in (tmp_path / "batch=0").iterdir()}
    now = read_current_plays(spark, str(tmp_path))
    assert now.count() == current_plays(plays).count()
    assert now.filter("CoverageScheme = 'made-up correction'").count() == 1


def test_whole_rows_are_sorted_only_after_they_are_dealt_by_play(spark, small_dir):
    plan = current_plays(read_table(spark, small_dir, "play_by_play"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.rindex("SortAggregate") < plan.index("Exchange")


def test_csv_files_of_limited_length_keep_neighbours_together(spark, small_dir, tmp_path):
    players = read_table(spark, small_dir, "skill_position_players").limit(100).coalesce(1)
    made_up = players.withColumn("PlayerId", F.monotonically_increasing_id())
    write_charting_csv(made_up, str(tmp_path / "csv"), rows_per_file=30)
    back = read_charting_csv(spark, str(tmp_path / "csv"), "skill_position_players")
    ranges = back.groupBy(F.input_file_name()).agg(F.min("PlayerId").alias("a"), F.max("PlayerId").alias("b"))
    assert sorted((r.a, r.b) for r in ranges.collect()) == [(0, 29), (30, 59), (60, 89), (90, 99)]
