"""Completions-over-expected reports on a scored model frame.

Each report takes a model frame with a prediction column (``pred`` by default) so it can run
with the fitted mixed model or with the model-free stand-in; the ``*_job`` functions read a data
set folder and use the stand-in, the mean completion rate of the row's route category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverroute.functions.columns import concat_label, over_expected, rounded_r_squared
from coverroute.functions.taxonomy import OTHER, SUPPORT_CATEGORIES
from coverroute.operators.metrics import coe_summary, ranked_value, with_rank
from coverroute.operators.reshape import unpivot_columns
from coverroute.operators.stability import SPLITS, paired_periods, period_sums
from coverroute.plans.frames import (clean_routes, model_frame, route_combinations,
                                     standin_pred, with_route_count)
from coverroute.sources.tables import PLAY_KEY, read_table

COE = "success_OE"


def _with_coe(scored: DataFrame, pred: str) -> DataFrame:
    return scored.withColumn(COE, over_expected("success", pred))


def coe_leaderboard(scored: DataFrame, pred: str = "pred", min_n: int = 20) -> DataFrame:
    """Every coverage and target-route pair with at least ``min_n`` rows, ranked overall by
    mean completions over expected, with a 1.96 standard deviation band and a label."""
    summary = coe_summary(_with_coe(scored, pred), ["CoverageScheme", "route_category"], COE,
                          1.96, min_n)
    summary = summary.withColumn("combo", concat_label("CoverageScheme", " : ", "route_category"))
    ranked = with_rank(summary, [ranked_value("mean_success_OE").desc_nulls_last(), F.col("combo").asc()])
    return ranked.select("CoverageScheme", "route_category", "mean_success_OE", "n",
                         "sd_success_OE", "low", "high", "combo",
                         F.col("rank").cast("int").alias("rank"))


def coe_by_coverage(scored: DataFrame, pred: str = "pred", min_n: int = 20) -> DataFrame:
    """Within each coverage, target-route categories ranked by mean completions over
    expected, with a one standard deviation band; pairs with fewer than ``min_n`` rows are
    left out."""
    summary = coe_summary(_with_coe(scored, pred), ["CoverageScheme", "route_category"], COE,
                          1.0, min_n)
    ranked = with_rank(summary, [ranked_value("mean_success_OE").desc_nulls_last(),
                                 F.col("route_category").asc()], ["CoverageScheme"])
    return ranked.select("CoverageScheme", "route_category", "mean_success_OE", "n",
                         "sd_success_OE", "low", "high", F.col("rank").cast("int").alias("rank"))


def supporting_shares(combos: DataFrame, scored: DataFrame, pred: str = "pred",
                      how: str = "left", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lengthen route combinations into one row per play, target row and supporting
    category with that category's share of the play's completions over expected:
    ``COE * count / n_routes``, zero counts included, so a play's shares sum to its COE. ``keep`` names
    columns of ``scored`` to carry along."""
    outcomes = scored.select(*PLAY_KEY, "success", F.col(pred).alias("_pred"), *keep)
    paired = with_route_count(combos).join(outcomes, PLAY_KEY, how)
    long = unpivot_columns(paired, [*PLAY_KEY, "target_route", "success", "_pred", "n_routes", *keep],
                           list(SUPPORT_CATEGORIES), "Supporting_Route", "_count")
    share = (F.col("success") - F.col("_pred")) * F.try_divide(F.col("_count"), F.col("n_routes"))
    return long.withColumn(COE, share)


def supporting_route_coe(combos: DataFrame, scored: DataFrame, pred: str = "pred") -> DataFrame:
    """Mean share of completions over expected per target route and supporting route.

    Plays outside the model frame stay in with a null share, which the mean skips; target
    route ``Other`` is left out."""
    shares = supporting_shares(combos, scored, pred).filter(F.col("target_route") != OTHER)
    means = shares.groupBy("target_route", "Supporting_Route").agg(F.avg(COE).alias(COE))
    ranked = with_rank(means, [ranked_value(COE).desc_nulls_last(), F.col("Supporting_Route").asc()],
                       ["target_route"])
    return ranked.select("target_route", "Supporting_Route", COE,
                         F.col("rank").cast("int").alias("rank"))


TARGET_KEYS = ["CoverageScheme", "route_category"]
SUPPORT_KEYS = ["target_route", "Supporting_Route"]


def target_sums(scored: DataFrame, period: str = "Week", pred: str = "pred") -> DataFrame:
    """COE sums per coverage, target route and period."""
    return period_sums(_with_coe(scored, pred), TARGET_KEYS, COE, period)


def support_week_sums(combos: DataFrame, scored: DataFrame, pred: str = "pred") -> DataFrame:
    """Sums of the supporting-route shares per target route, supporting route and week, target
    route ``Other`` included.

    Each combination row pairs with every model row of its play for the outcome and, again,
    for the week, so k model rows give k*k rows. The second side is pre-counted per play and
    week and carried as a row weight, which gives the same means and counts without
    materialising the k*k rows.
    """
    shares = supporting_shares(combos, scored, pred, how="inner")
    copies = scored.groupBy(*PLAY_KEY, "Week").agg(F.count(F.lit(1)).alias("_copies"))
    return period_sums(shares.join(copies, PLAY_KEY, "inner"), SUPPORT_KEYS, COE, "Week", "_copies")


def support_season_sums(combos: DataFrame, scored: DataFrame) -> DataFrame:
    """Sums of the supporting-route shares per season. A play has one season, so each combination row
    pairs with every model row of its play once."""
    shares = supporting_shares(combos, scored, how="inner", keep=("Season",))
    return period_sums(shares, SUPPORT_KEYS, COE, "Season")


def split_weeks(sums: DataFrame, keys: list[str], split: str) -> DataFrame:
    """Group means in the two halves of the weeks, paired; groups with more than 20 rows in both
    halves together, with the rounded R-squared of the halves."""
    first, second, a, b = SPLITS[split]
    return paired_periods(sums, keys, "Week", first, second, (a, b)).select(*keys, a, b, "n", "r_squared")


def stability_target(scored: DataFrame, split: str, pred: str = "pred") -> DataFrame:
    """Stability of COE per coverage and target route between two halves of the weeks."""
    return split_weeks(target_sums(scored, pred=pred), TARGET_KEYS, split)


def stability_support(combos: DataFrame, scored: DataFrame, split: str,
                      pred: str = "pred") -> DataFrame:
    """Stability of the supporting-route shares per target and supporting route."""
    return split_weeks(support_week_sums(combos, scored, pred=pred), SUPPORT_KEYS, split)


def supporting_route_coe_by_coverage(combos: DataFrame, scored: DataFrame) -> DataFrame:
    """Mean share of completions over expected per coverage, target route and supporting route,
    over all pairs of a combination and a model row of its play with a known outcome; target route
    ``Other`` is left out. ``n`` counts the pairs."""
    known = scored.filter(F.col("success").isNotNull()).select(
        *PLAY_KEY, "CoverageScheme", (F.col("success") - F.col("pred")).alias("_coe"))
    pairs = with_route_count(combos).filter(F.col("target_route") != OTHER).join(known, PLAY_KEY)
    keys = ["CoverageScheme", "target_route"]
    means = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *[
        F.avg(F.col("_coe") * F.try_divide(F.col(c), F.col("n_routes"))).alias(c)
        for c in SUPPORT_CATEGORIES])
    long = unpivot_columns(means, [*keys, "n"], list(SUPPORT_CATEGORIES), "Supporting_Route", COE)
    ranked = with_rank(long, [ranked_value(COE).desc_nulls_last(), F.col("Supporting_Route").asc()], keys)
    return ranked.select(*keys, "Supporting_Route", "n", COE, F.col("rank").cast("int"))


def season_stability(sums: DataFrame, keys: list[str], metric: str) -> DataFrame:
    """Pair each group's mean of one season with its mean of the next: for each season that has a
    successor, the number of pairs with more than 20 rows and their rounded R-squared."""
    means = sums.groupBy("Season", *keys).agg(F.sum("_rows").alias("_n"),
                                              (F.sum("_total") / F.sum("_rows")).alias("_mean"))
    later = means.select((F.col("Season") - 1).alias("Season"), *keys, F.col("_n").alias("_n2"),
                         F.col("_mean").alias("_mean2"))
    pairs = means.join(later, ["Season", *keys]).filter(F.col("_n") + F.col("_n2") > 20)
    seasons = means.select("Season").distinct().join(later.select("Season").distinct(), "Season")
    found = pairs.groupBy("Season").agg(
        F.count(F.lit(1)).alias("pairs"), rounded_r_squared(F.col("_mean"), F.col("_mean2")).alias("r_squared"))
    return seasons.join(found, "Season", "left").select(
        F.lit(metric).alias("metric"), F.col("Season").cast("int"),
        F.coalesce("pairs", F.lit(0)).alias("pairs"), "r_squared")


# --- jobs over a data set folder, with the stand-in prediction --------------------------

def standin_scored(spark: SparkSession, folder: str) -> DataFrame:
    """The model frame of a data set with the stand-in prediction ``pred``."""
    plays = read_table(spark, folder, "play_by_play")
    players = read_table(spark, folder, "skill_position_players")
    return standin_pred(model_frame(plays, players))


def combinations_of(spark: SparkSession, folder: str) -> DataFrame:
    return route_combinations(clean_routes(read_table(spark, folder, "skill_position_players")))


def coe_leaderboard_job(spark: SparkSession, folder: str) -> DataFrame:
    return coe_leaderboard(standin_scored(spark, folder))


def coe_by_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return coe_by_coverage(standin_scored(spark, folder))


def supporting_route_coe_job(spark: SparkSession, folder: str) -> DataFrame:
    return supporting_route_coe(combinations_of(spark, folder), standin_scored(spark, folder))


def stability_target_odd_even_job(spark: SparkSession, folder: str) -> DataFrame:
    return stability_target(standin_scored(spark, folder), "odd_even")


def stability_target_halves_job(spark: SparkSession, folder: str) -> DataFrame:
    return stability_target(standin_scored(spark, folder), "halves")


def stability_support_odd_even_job(spark: SparkSession, folder: str) -> DataFrame:
    return stability_support(combinations_of(spark, folder), standin_scored(spark, folder),
                             "odd_even")


def stability_support_halves_job(spark: SparkSession, folder: str) -> DataFrame:
    return stability_support(combinations_of(spark, folder), standin_scored(spark, folder),
                             "halves")


__all__ = ["coe_leaderboard", "coe_by_coverage", "supporting_route_coe", "supporting_shares",
           "stability_target", "stability_support"]
