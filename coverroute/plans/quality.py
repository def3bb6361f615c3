"""Data-quality checks of a charting load: defect counts, orphans, multi-target plays,
week mismatches and charting delays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverroute.functions.taxonomy import BLOCKING, PICK, RUN_FAKE, TAXONOMY_ROUTES
from coverroute.operators.selection import lower_quantile_exact
from coverroute.plans.frames import clean_routes
from coverroute.operators.reshape import pivot_counts
from coverroute.functions.taxonomy import SUPPORT_CATEGORIES
from coverroute.session import output_folder
from coverroute.sources.tables import PLACEHOLDER_PLAYER_ID, PLAY_KEY, read_table

_NOT_BINNED_OK = (*TAXONOMY_ROUTES, BLOCKING, RUN_FAKE, PICK, "NULL")


def _checks(df: DataFrame, **values) -> DataFrame:
    """One aggregate row turned into (check, value) rows."""
    agg = df.agg(*[F.coalesce(v, F.lit(0)).cast("long").alias(k) for k, v in values.items()])
    pairs = [x for k in values for x in (F.lit(k), F.col(k))]
    return agg.select(F.stack(F.lit(len(values)), *pairs).alias("check", "value"))


def _versions(df: DataFrame, mark: Column) -> DataFrame:
    """Per play: its rows, its different rows (``versions``) and how many of these fulfil ``mark``. Rows of
    a play are the same if 128 bits of hashes over all columns, and over which of them are null, agree."""
    values = [v for c in df.columns for v in (F.col(c).isNull(), F.col(c))]
    digest = [F.xxhash64(F.lit(seed), *values).alias(f"_hash{seed}") for seed in (1, 2)]
    different = (df.select(*PLAY_KEY, *digest, F.coalesce(mark, F.lit(False)).alias("_mark"))
                 .groupBy(*PLAY_KEY, "_hash1", "_hash2", "_mark").agg(F.count(F.lit(1)).alias("_rows")))
    return different.groupBy(*PLAY_KEY).agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("versions"),
                                            F.count_if("_mark").alias("marked"))


def chart_quality_report(plays: DataFrame, players: DataFrame) -> DataFrame:
    """One row per known defect of a charting load with its count.

    Exact repeats are found by play and row digest, so no whole row is shuffled; each check family is
    one aggregate and the families are stacked with a union, so no join is needed.
    """
    pbp = _checks(plays, pbp_rows=F.count(F.lit(1)), null_epa=F.count_if(F.col("EPA").isNull()),
                  week_outside_1_17=F.count_if(~F.coalesce(F.col("Week").between(1, 17), F.lit(False))))
    plays_part = _checks(_versions(plays, F.lit(False)), pbp_plays=F.count(F.lit(1)),
                         pbp_exact_repeats=F.sum(F.col("rows") - F.col("versions")),
                         pbp_corrected_plays=F.count_if(F.col("versions") >= 2))
    route = F.col("Route")
    spp = _checks(players, spp_rows=F.count(F.lit(1)), null_route=F.count_if(route.isNull()),
                  route_text_null=F.count_if(route == "NULL"),
                  route_unbinned=F.count_if(route.isNotNull() & ~route.isin(*_NOT_BINNED_OK)),
                  placeholder_player_rows=F.count_if(F.col("PlayerId") == F.lit(PLACEHOLDER_PLAYER_ID)))
    two = _checks(_versions(players, F.col("Target") == 1),
                  spp_exact_repeats=F.sum(F.col("rows") - F.col("versions")),
                  plays_two_targets=F.count_if(F.col("marked") >= 2))
    targets = players.filter(F.col("Target") == 1).select(*PLAY_KEY)
    pass_keys = plays.filter(F.col("Attempt") == "1").select(*PLAY_KEY).distinct()
    no_target = _checks(pass_keys.join(targets, PLAY_KEY, "left_anti"),
                        pass_plays_no_target=F.count(F.lit(1)))
    routes = clean_routes(players)
    support = pivot_counts(routes.filter(F.col("Target") == 0), PLAY_KEY, "route_category",
                           SUPPORT_CATEGORIES)
    target_plays = routes.filter(F.col("Target") == 1).select(*PLAY_KEY)
    other_six = _checks(support.filter(F.col("Other") == 6).join(target_plays, PLAY_KEY, "left_semi"),
                        other_six=F.count(F.lit(1)))
    out = pbp
    for part in (plays_part, spp, two, no_target, other_six):
        out = out.unionByName(part)
    return out


def chart_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The defect counts, written with the load date."""
    report = chart_quality_report(read_table(spark, folder, "play_by_play"),
                                  read_table(spark, folder, "skill_position_players"))
    path, today = output_folder(spark, "chart_quality_report", folder), dt.date.today().isoformat()
    (report.withColumn("load_date", F.lit(today))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_date").parquet(path))
    return spark.read.parquet(path).filter(F.col("load_date") == today) \
        .select("check", "value")


def orphan_player_rows(plays: DataFrame, players: DataFrame, points: DataFrame) -> DataFrame:
    """Player rows whose play is missing, and points rows whose player never appears on a
    play of that game (null keys never match)."""
    play_keys = plays.select(*PLAY_KEY).distinct()
    lost_players = players.join(play_keys, PLAY_KEY, "left_anti").select(
        F.lit("players").alias("source"), "GameID", "EventID", "PlayerId")
    appearances = players.select("GameID", "PlayerId").distinct()
    lost_points = points.join(appearances, ["GameID", "PlayerId"], "left_anti").select(
        F.lit("points").alias("source"), "GameID", F.lit(None).cast("long").alias("EventID"),
        "PlayerId")
    return lost_players.unionByName(lost_points)


def orphan_player_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_player_rows(*[read_table(spark, folder, n) for n in
                                ("play_by_play", "skill_position_players", "player_total_points")])


def multi_target_plays(players: DataFrame) -> DataFrame:
    """Plays with two or more distinct targeted player rows, with the targeted ids."""
    targets = players.filter(F.col("Target") == 1).distinct()
    return (targets.groupBy(*PLAY_KEY)
            .agg(F.count(F.lit(1)).alias("targets"),
                 F.array_sort(F.collect_set("PlayerId")).alias("players"))
            .filter(F.col("targets") >= 2))


def multi_target_plays_job(spark: SparkSession, folder: str) -> DataFrame:
    return multi_target_plays(read_table(spark, folder, "skill_position_players"))


def game_week_mismatch(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct play (key, Season, Week) whose Season or Week differs from its game's; a
    missing game or a null on either side counts as a difference."""
    keys = plays.select("GameID", "EventID", "Season", "Week").distinct()
    g = games.select("GameID", F.col("Season").alias("game_season"), F.col("Week").alias("game_week"))
    same = (F.coalesce(F.col("Season") == F.col("game_season"), F.lit(False))
            & F.coalesce(F.col("Week") == F.col("game_week"), F.lit(False)))
    return keys.join(g, ["GameID"], "left").filter(~same).select(
        "GameID", "EventID", "Season", "Week", "game_season", "game_week")


def game_week_mismatch_job(spark: SparkSession, folder: str) -> DataFrame:
    return game_week_mismatch(read_table(spark, folder, "play_by_play"),
                              read_table(spark, folder, "game_info"))


_MICROS_PER_HOUR = 3_600_000_000.0


def late_chart_rows(plays: DataFrame, games: DataFrame, late_hours: float = 168.0) -> DataFrame:
    """Charting delay after kickoff per game Season and Week: rows, rows later than
    ``late_hours``, the largest delay and the exact lower median delay (hours)."""
    delay_us = F.unix_micros(F.col("ChartedAt")) - F.unix_micros(F.col("GameDate"))
    rows = (plays.select("GameID", "ChartedAt")
            .join(games.select("GameID", "Season", "Week", "GameDate"), ["GameID"], "inner")
            .select("Season", "Week", delay_us.alias("_us")))
    stats = rows.groupBy("Season", "Week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_us") / F.lit(_MICROS_PER_HOUR) > late_hours).alias("late_rows"),
        F.max("_us").alias("_max"))
    median = lower_quantile_exact(rows, ["Season", "Week"], "_us", 0.5, "_median")
    return stats.join(median, ["Season", "Week"], "left").select(
        F.col("Season").cast("int"), F.col("Week").cast("int"), "rows", "late_rows",
        (F.col("_max") / F.lit(_MICROS_PER_HOUR)).alias("max_delay_hours"),
        (F.col("_median") / F.lit(_MICROS_PER_HOUR)).alias("median_delay_hours"))


def late_chart_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_chart_rows(read_table(spark, folder, "play_by_play"),
                           read_table(spark, folder, "game_info"))
