"""Descriptive reports on routes, coverages, teams and players.

They use the model frame (with the stand-in prediction where they need one), the route
combinations, the raw player rows and the points table. Every ranking runs over aggregated
rows; per-group windows partition aggregated tables, never raw rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverroute.functions.columns import indicator
from coverroute.functions.taxonomy import (BLOCKING, MODEL_CATEGORIES, RUN_FAKE,
                                           SUPPORT_CATEGORIES, in_taxonomy, route_category)
from coverroute.operators.metrics import ranked_value, with_global_rank, with_rank
from coverroute.operators.reshape import pivot_counts, row_sum
from coverroute.operators.stability import SPLITS, trend_band, trend_line
from coverroute.plans import reports
from coverroute.plans.frames import (clean_routes, model_frame, model_frame_with,
                                     play_first_values, play_min_season, route_combinations,
                                     standin_pred)
from coverroute.plans.revisions import current_plays
from coverroute.sources.tables import PLACEHOLDER_PLAYER_ID, PLAY_KEY, read_table

COE = "coe"


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    plays, players = _tables(spark, folder, "play_by_play", "skill_position_players")
    return standin_pred(model_frame(plays, players))


def combination_label(prefix: str = "target_route") -> F.Column:
    """``<target route> | <Other>,<Short>,...,<DoubleMove>`` from a route-combinations row."""
    counts = F.concat_ws(",", *[F.col(c).cast("string") for c in SUPPORT_CATEGORIES])
    return F.concat(F.col(prefix), F.lit(" | "), counts)


# --- route combinations -----------------------------------------------------------------

def route_combination_popularity(combos: DataFrame, plays: DataFrame, top: int = 25) -> DataFrame:
    """The ``top`` most frequent target-and-support combinations of each season."""
    season = play_first_values(plays, ["Season"], tie="Season")
    counted = (combos.join(season, PLAY_KEY, "inner")
               .filter(F.col("Season").isNotNull())
               .withColumn("combination", combination_label())
               .groupBy("Season", "combination").agg(F.count(F.lit(1)).alias("plays")))
    ranked = with_rank(counted, [F.col("plays").desc(), F.col("combination").asc()], ["Season"])
    return ranked.filter(F.col("rank") <= top).select(
        F.col("Season").cast("int"), "combination", "plays", F.col("rank").cast("int"))


def route_combination_popularity_job(spark: SparkSession, folder: str) -> DataFrame:
    plays, players = _tables(spark, folder, "play_by_play", "skill_position_players")
    return route_combination_popularity(route_combinations(clean_routes(players)), plays)


def route_combination_success(combos: DataFrame, scored: DataFrame, min_n: int = 30) -> DataFrame:
    """Completion rate and mean COE of every combination with at least ``min_n`` paired
    rows of known outcome, ranked by mean COE."""
    outcomes = scored.filter(F.col("success").isNotNull()).select(*PLAY_KEY, "success", "pred")
    agg = (combos.join(outcomes, PLAY_KEY, "inner")
           .withColumn("combination", combination_label())
           .groupBy("combination")
           .agg(F.count(F.lit(1)).alias("n"), F.avg("success").alias("completion_rate"),
                F.avg(F.col("success") - F.col("pred")).alias("mean_coe"))
           .filter(F.col("n") >= min_n))
    ranked = with_rank(agg, [ranked_value("mean_coe").desc(), F.col("combination").asc()])
    return ranked.select("combination", "n", "completion_rate", "mean_coe",
                         F.col("rank").cast("int"))


def route_combination_success_job(spark: SparkSession, folder: str) -> DataFrame:
    plays, players = _tables(spark, folder, "play_by_play", "skill_position_players")
    scored = standin_pred(model_frame(plays, players))
    return route_combination_success(route_combinations(clean_routes(players)), scored)


# --- COE by time, team and player ------------------------------------------------------------

def _with_season(scored: DataFrame, plays: DataFrame) -> DataFrame:
    return scored.join(play_min_season(plays), PLAY_KEY, "left")


def weekly_coe_by_route(scored: DataFrame, plays: DataFrame) -> DataFrame:
    """COE per season, week and target-route category, with its running total through the
    season."""
    rows = _with_season(scored.filter(F.col("success").isNotNull()), plays) \
        .withColumn(COE, F.col("success") - F.col("pred"))
    weekly = rows.groupBy("Season", "Week", "route_category").agg(
        F.count(F.lit(1)).alias("targets"), F.avg(COE).alias("mean_coe"), F.sum(COE).alias("_sum"))
    running = Window.partitionBy("Season", "route_category").orderBy("Week") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return weekly.withColumn("cumulative_coe", F.sum("_sum").over(running)).select(
        F.col("Season").cast("int"), F.col("Week").cast("int"), "route_category", "targets",
        "mean_coe", "cumulative_coe")


def weekly_coe_by_route_job(spark: SparkSession, folder: str) -> DataFrame:
    plays, players = _tables(spark, folder, "play_by_play", "skill_position_players")
    return weekly_coe_by_route(standin_pred(model_frame(plays, players)), plays)


def receiver_coe_leaderboard(scored: DataFrame, min_targets: int = 20) -> DataFrame:
    """Identified receivers with at least ``min_targets`` targets, ranked by COE per target."""
    rows = scored.filter(F.col("success").isNotNull()
                         & (F.col("PlayerId") != F.lit(PLACEHOLDER_PLAYER_ID)))
    coe = F.col("success") - F.col("pred")
    agg = (rows.groupBy("PlayerId")
           .agg(F.count(F.lit(1)).alias("targets"), F.sum("success").cast("long").alias("completions"),
                F.avg(coe).alias("coe_per_target"), F.sum(coe).alias("coe_total"))
           .filter(F.col("targets") >= min_targets))
    ranked = with_global_rank(agg, [ranked_value("coe_per_target").desc(), F.col("PlayerId").asc()])
    return ranked.select("PlayerId", "targets", "completions", "coe_per_target", "coe_total",
                         F.col("rank").cast("int"))


def receiver_coe_leaderboard_job(spark: SparkSession, folder: str) -> DataFrame:
    return receiver_coe_leaderboard(_scored(spark, folder))


def offense_coe_by_season(scored: DataFrame, plays: DataFrame) -> DataFrame:
    """Each offence's targets, mean COE and completion rate per season."""
    rows = _with_season(scored.filter(F.col("success").isNotNull()), plays)
    return (rows.groupBy("Season", "OffensiveTeam")
            .agg(F.count(F.lit(1)).alias("targets"),
                 F.avg(F.col("success") - F.col("pred")).alias("mean_coe"),
                 F.avg("success").alias("completion_rate"))
            .select(F.col("Season").cast("int"), "OffensiveTeam", "targets", "mean_coe",
                    "completion_rate"))


def offense_coe_by_season_job(spark: SparkSession, folder: str) -> DataFrame:
    plays, players = _tables(spark, folder, "play_by_play", "skill_position_players")
    return offense_coe_by_season(standin_pred(model_frame(plays, players)), plays)


def defense_coe_allowed(scored: DataFrame, min_n: int = 20) -> DataFrame:
    """COE allowed by each defence in each coverage (at least ``min_n`` rows), best
    coverage first."""
    rows = scored.filter(F.col("success").isNotNull())
    agg = (rows.groupBy("DefensiveTeam", "CoverageScheme")
           .agg(F.count(F.lit(1)).alias("n"),
                F.avg(F.col("success") - F.col("pred")).alias("coe_allowed"))
           .filter(F.col("n") >= min_n))
    ranked = with_rank(agg, [ranked_value("coe_allowed").asc(), F.col("CoverageScheme").asc()],
                       ["DefensiveTeam"])
    return ranked.select("DefensiveTeam", "CoverageScheme", "n", "coe_allowed",
                         F.col("rank").cast("int"))


def defense_coe_allowed_job(spark: SparkSession, folder: str) -> DataFrame:
    return defense_coe_allowed(_scored(spark, folder))


def coe_residual_quantiles(scored: DataFrame, qs=(0.05, 0.25, 0.5, 0.75, 0.95),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of COE per target-route category (rank error about
    1/accuracy), with the exact row count."""
    rows = scored.filter(F.col("success").isNotNull()).withColumn(COE, F.col("success") - F.col("pred"))
    agg = rows.groupBy("route_category").agg(
        F.percentile_approx(COE, list(qs), accuracy).alias("_v"), F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return agg.select("route_category", F.explode(pairs).alias("_p"), "n").select(
        "route_category", F.col("_p.q").alias("q"), F.col("_p.value").alias("value"), "n")


def coe_residual_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return coe_residual_quantiles(_scored(spark, folder))


# --- plain rates and counts -------------------------------------------------------------------

def completion_rate_by_coverage_and_route(frame: DataFrame) -> DataFrame:
    """Model-free completion rate of each coverage and target-route pair, and the pair's share
    of its coverage's targets."""
    agg = frame.groupBy("CoverageScheme", "route_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("success") == 1).alias("completions"),
        F.count("success").alias("_known"))
    per_cov = Window.partitionBy("CoverageScheme")
    return agg.select(
        "CoverageScheme", "route_category", "n", "completions",
        F.when(F.col("_known") > 0, F.col("completions") / F.col("_known")).alias("completion_rate"),
        (F.col("n") / F.sum("n").over(per_cov)).alias("share_of_coverage"))


def completion_rate_by_coverage_and_route_job(spark: SparkSession, folder: str) -> DataFrame:
    return completion_rate_by_coverage_and_route(model_frame(*_tables(spark, folder, "play_by_play", "skill_position_players")))


def epa_by_coverage_and_route(plays: DataFrame, players: DataFrame, min_n: int = 20) -> DataFrame:
    """Mean and SD of expected points added per coverage and target-route pair (at least
    ``min_n`` rows), ranked within coverage."""
    frame = model_frame_with(plays, players, keep=("EPA",))
    agg = (frame.groupBy("CoverageScheme", "route_category")
           .agg(F.count(F.lit(1)).alias("n"), F.avg("EPA").alias("mean_epa"),
                F.stddev_samp("EPA").alias("sd_epa"))
           .filter(F.col("n") >= min_n))
    ranked = with_rank(agg, [ranked_value("mean_epa").desc(), F.col("route_category").asc()],
                       ["CoverageScheme"])
    return ranked.select("CoverageScheme", "route_category", "n", "mean_epa", "sd_epa",
                         F.col("rank").cast("int"))


def epa_by_coverage_and_route_job(spark: SparkSession, folder: str) -> DataFrame:
    return epa_by_coverage_and_route(*_tables(spark, folder, "play_by_play", "skill_position_players"))


def drop_type_frequency(frame: DataFrame) -> DataFrame:
    """Model-frame rows per collapsed drop type."""
    return (frame.filter(F.col("DropType").isNotNull())
            .groupBy("DropType").agg(F.count(F.lit(1)).alias("rows")))


def drop_type_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    return drop_type_frequency(model_frame(*_tables(spark, folder, "play_by_play", "skill_position_players")))


def coverage_route_cell_matrix(frame: DataFrame) -> DataFrame:
    """Targets per coverage (rows) and route category (columns), with the row total."""
    names = [c.replace(" ", "_") for c in MODEL_CATEGORIES]
    wide = pivot_counts(frame, ["CoverageScheme"], "route_category", MODEL_CATEGORIES, names)
    return wide.withColumn("total", row_sum(names)).select("CoverageScheme", *names, "total")


def coverage_route_cell_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return coverage_route_cell_matrix(model_frame(*_tables(spark, folder, "play_by_play", "skill_position_players")))


def route_mix_by_down(frame: DataFrame) -> DataFrame:
    """Share of each target-route category on each down, with completion rates."""
    agg = frame.groupBy("Down", "route_category").agg(
        F.count(F.lit(1)).alias("targets"), F.avg("success").alias("completion_rate"))
    per_down = Window.partitionBy("Down")
    return agg.select("Down", "route_category", "targets",
                      (F.col("targets") / F.sum("targets").over(per_down)).alias("share"),
                      "completion_rate")


def route_mix_by_down_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_mix_by_down(model_frame(*_tables(spark, folder, "play_by_play", "skill_position_players")))


def coverage_usage_by_defense(plays: DataFrame) -> DataFrame:
    """How often each defence called each coverage per season, as a share of its charted
    pass rows (every stored row counts)."""
    passes = plays.filter(F.col("Attempt") != "NULL")
    agg = passes.groupBy("Season", "DefensiveTeam", "CoverageScheme").agg(F.count(F.lit(1)).alias("plays"))
    per_def = Window.partitionBy("Season", "DefensiveTeam")
    return agg.select(F.col("Season").cast("int"), "DefensiveTeam", "CoverageScheme", "plays",
                      (F.col("plays") / F.sum("plays").over(per_def)).alias("share"))


def coverage_usage_by_defense_job(spark: SparkSession, folder: str) -> DataFrame:
    return coverage_usage_by_defense(read_table(spark, folder, "play_by_play"))


def route_name_frequency(players: DataFrame) -> DataFrame:
    """Every raw route name as charted, its share of all rows, its category and whether it
    is one of the taxonomy's names."""
    agg = players.groupBy("Route").agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()  # one row per distinct route name: a small table
    return agg.select("Route", "rows", (F.col("rows") / F.sum("rows").over(everything)).alias("share"),
                      route_category("Route").alias("route_category"),
                      in_taxonomy("Route").alias("in_taxonomy"))


def route_name_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_name_frequency(read_table(spark, folder, "skill_position_players"))


def blocking_and_run_fake_rates(players: DataFrame, plays: DataFrame) -> DataFrame:
    """Per offence and season: share of player rows blocking as a receiver and share of run
    fakes, with the flags the route cleaning computes."""
    teams = play_first_values(plays, ["Season", "OffensiveTeam"], tie="OffensiveTeam")
    route, pos = F.col("Route"), F.col("OnFieldPosition")
    rows = (players.filter(route.isNotNull())
            .join(teams, PLAY_KEY, "inner")
            .withColumns({"wr_blocker": indicator((route == BLOCKING)
                                                  & F.coalesce(pos.isin("WR", "SWR"), F.lit(False))),
                          "run_fake": indicator(route == RUN_FAKE)}))
    return (rows.groupBy("Season", "OffensiveTeam")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("wr_blocker").alias("wr_block_share"),
                 F.avg("run_fake").alias("run_fake_share"))
            .select(F.col("Season").cast("int"), "OffensiveTeam", "rows", "wr_block_share",
                    "run_fake_share"))


def blocking_and_run_fake_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    plays, players = _tables(spark, folder, "play_by_play", "skill_position_players")
    return blocking_and_run_fake_rates(players, plays)


def distinct_receivers_per_team(players: DataFrame, plays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct identified receivers each offence targeted per season
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    teams = play_first_values(plays, ["Season", "OffensiveTeam"], tie="OffensiveTeam")
    targets = players.filter((F.col("Target") == 1) & (F.col("PlayerId") != F.lit(PLACEHOLDER_PLAYER_ID)))
    return (targets.join(teams, PLAY_KEY, "inner")
            .groupBy("Season", "OffensiveTeam")
            .agg(F.approx_count_distinct("PlayerId", rsd).cast("long").alias("receivers"))
            .select(F.col("Season").cast("int"), "OffensiveTeam", "receivers"))


def distinct_receivers_per_team_job(spark: SparkSession, folder: str) -> DataFrame:
    plays, players = _tables(spark, folder, "play_by_play", "skill_position_players")
    return distinct_receivers_per_team(players, plays)


def season_completion_summary(current: DataFrame) -> DataFrame:
    """Per season, from the current version of every play: attempts, completions, sacks,
    completion rate and mean EPA of passes and sacks."""
    att, comp = F.col("Attempt"), F.col("Completion")
    agg = current.groupBy("Season").agg(
        F.count_if(att == "1").alias("attempts"),
        F.count_if((att == "1") & (comp == "1")).alias("completions"),
        F.count_if(att == "0").alias("sacks"),
        F.avg(F.when(att.isin("1", "0"), F.col("EPA"))).alias("mean_epa"))
    return agg.select(F.col("Season").cast("int"), "attempts", "completions", "sacks",
                      F.when(F.col("attempts") > 0, F.col("completions") / F.col("attempts"))
                      .alias("completion_rate"), "mean_epa")


def season_completion_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return season_completion_summary(current_plays(read_table(spark, folder, "play_by_play")))


# --- points -----------------------------------------------------------------------------------

def _points_with_season(points: DataFrame, games: DataFrame) -> DataFrame:
    return points.distinct().join(games.select("GameID", "Season"), ["GameID"], "inner")


def top_players_by_points(points: DataFrame, games: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` players of each season by total points, with games played."""
    agg = (_points_with_season(points, games)
           .groupBy("Season", "PlayerId")
           .agg(F.coalesce(F.sum("TotalPoints"), F.lit(0.0)).alias("total_points"),
                F.countDistinct("GameID").alias("games")))
    ranked = with_rank(agg, [ranked_value("total_points").desc(), F.col("PlayerId").asc()], ["Season"])
    return ranked.filter(F.col("rank") <= top).select(
        F.col("Season").cast("int"), "PlayerId", "total_points", "games", F.col("rank").cast("int"))


def top_players_by_points_job(spark: SparkSession, folder: str) -> DataFrame:
    points, games = _tables(spark, folder, "player_total_points", "game_info")
    return top_players_by_points(points, games)


def points_per_target(points: DataFrame, games: DataFrame, frame: DataFrame) -> DataFrame:
    """Each identified receiver's season points against their targets in the model frame."""
    seasons = games.select("GameID", "Season")
    targets = (frame.filter(F.col("PlayerId") != F.lit(PLACEHOLDER_PLAYER_ID))
               .join(seasons, ["GameID"], "inner")
               .groupBy("Season", "PlayerId").agg(F.count(F.lit(1)).alias("targets")))
    totals = (_points_with_season(points, games)
              .groupBy("Season", "PlayerId").agg(F.sum("TotalPoints").alias("_pts")))
    return (targets.join(totals, ["Season", "PlayerId"], "left")
            .withColumn("total_points", F.coalesce(F.col("_pts"), F.lit(0.0)))
            .select(F.col("Season").cast("int"), "PlayerId", "total_points", "targets",
                    (F.col("total_points") / F.col("targets")).alias("points_per_target")))


def points_per_target_job(spark: SparkSession, folder: str) -> DataFrame:
    points, games, plays, players = _tables(spark, folder, "player_total_points", "game_info",
                                            "play_by_play", "skill_position_players")
    return points_per_target(points, games, model_frame(plays, players))


# --- stability trend lines ---------------------------------------------------------------------

def _each_comparison(combos: DataFrame, scored: DataFrame,
                     describe: Callable[[DataFrame, str, str, Column], DataFrame]) -> DataFrame:
    from coverroute.plans.modeling import STABILITY_COMPARISONS, stability_tables
    tables = stability_tables(combos, scored)
    return reduce(DataFrame.unionByName, [
        describe(tables[name], *SPLITS[split][2:], F.lit(name)) for _, split, name in STABILITY_COMPARISONS])


def stability_trend_lines(combos: DataFrame, scored: DataFrame) -> DataFrame:
    """Least-squares line and 95% band through each of the four stability comparisons."""
    return _each_comparison(combos, scored, trend_line)


def stability_trend_band(combos: DataFrame, scored: DataFrame) -> DataFrame:
    """The trend line of each stability comparison at 80 places, with its 95% band along it."""
    return _each_comparison(combos, scored, trend_band)


def stability_trend_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    plays, players = _tables(spark, folder, "play_by_play", "skill_position_players")
    scored = standin_pred(model_frame(plays, players))
    return stability_trend_lines(route_combinations(clean_routes(players)), scored)


def stability_trend_band_job(spark: SparkSession, folder: str) -> DataFrame:
    plays, players = _tables(spark, folder, "play_by_play", "skill_position_players")
    scored = standin_pred(model_frame(plays, players))
    return stability_trend_band(route_combinations(clean_routes(players)), scored)
