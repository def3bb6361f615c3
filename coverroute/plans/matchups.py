"""Who beats expectation against what: reports on targets scored by the fitted completion model.

Each report is a function of the scored targets (model-frame rows with a known outcome, the fitted
probability ``pred`` and ``coe``, the outcome minus it), so it can be used with any other prediction;
its ``*_job`` of (spark, folder) fits the base model on all targets and writes the scored targets and
the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverroute.functions.columns import over_expected
from coverroute.functions.taxonomy import BLOCKING, RUN_FAKE, route_category
from coverroute.operators.cleaning import filter_not_in, replace_sentinel
from coverroute.operators.metrics import ranked_value
from coverroute.operators.resampling import resampled_means
from coverroute.operators.shrinkage import shrunk_means
from coverroute.plans.frames import clean_routes, model_frame_with, route_combinations
from coverroute.plans.insights import combination_label
from coverroute.plans.modeling import fitted_rows, fitted_scored_frame
from coverroute.session import materialize, output_folder
from coverroute.sources.tables import PLAY_KEY, read_table

#: The feed's id for players it could not identify.
UNIDENTIFIED = 4000000000
CELL = ["CoverageScheme", "route_category"]


def scored_targets(spark: SparkSession, folder: str, out: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Targets with a known outcome, scored by the base model fitted on all of them; model and rows are
    written under ``out``. ``keep`` adds columns of the play table."""
    frame = materialize(fitted_rows(model_frame_with(
        read_table(spark, folder, "play_by_play"), read_table(spark, folder, "skill_position_players"), keep)))
    scored, model = fitted_scored_frame(frame)
    model.save(spark, f"{out}/model")
    scored.withColumn("coe", over_expected("success", "pred")).write.mode("overwrite").parquet(f"{out}/scored_targets")
    return spark.read.parquet(f"{out}/scored_targets")


def _written(spark: SparkSession, result: DataFrame, out: str) -> DataFrame:
    result.write.mode("overwrite").parquet(f"{out}/result")
    return spark.read.parquet(f"{out}/result")


def _report(name: str, report: Callable[[DataFrame], DataFrame], spark: SparkSession, folder: str) -> DataFrame:
    out = output_folder(spark, name, folder)
    return _written(spark, report(scored_targets(spark, folder, out)), out)


# --- which cells truly beat expectation ---------------------------------------------------------

def coe_significance(scored: DataFrame, min_n: int = 20, draws: int = 2000) -> DataFrame:
    """Mean completions over expected per coverage and target route with a 95 percent interval from
    resampled games, and whether the interval lies ``above`` or ``below`` zero. The model isn't fitted
    again for each resample, so its own uncertainty isn't part of the interval."""
    means = resampled_means(scored, "GameID", CELL, "coe", draws).filter(F.col("n") >= min_n)
    verdict = F.when(F.col("low") > 0, "above").when(F.col("high") < 0, "below").otherwise("none")
    return means.select(*CELL, "n", F.col("mean").alias("mean_coe"), "low", "high", verdict.alias("verdict"))


def coe_significance_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which coverage and target-route pairs truly beat or miss expectation."""
    return _report("coe_significance_report", coe_significance, spark, folder)


# --- receivers against coverages ----------------------------------------------------------------

def receiver_coe_by_coverage(scored: DataFrame) -> DataFrame:
    """Completions over expected of every identified receiver against every coverage, shrunk towards
    the receiver's overall mean as far as few targets or a small spread between coverages suggest.
    Repeated rows of one target count once."""
    targets = (scored.filter(F.col("PlayerId") != UNIDENTIFIED)
               .groupBy(*PLAY_KEY, "PlayerId", "CoverageScheme").agg(F.avg("coe").alias("coe")))
    return shrunk_means(targets, "PlayerId", "CoverageScheme", "coe").select(
        "PlayerId", "CoverageScheme", "n", F.col("mean").alias("mean_coe"),
        F.col("overall").alias("overall_coe"), F.col("shrunk").alias("shrunk_coe"))


def receiver_coe_by_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Matchups worth calling: receivers against coverages."""
    return _report("receiver_coe_by_coverage", receiver_coe_by_coverage, spark, folder)


# --- who runs what beside whom --------------------------------------------------------------------

def _side(target: Column, support: Column) -> Column:
    """Whether two players line up on one side of the center; ``center`` if one of them has no side."""
    sided = F.coalesce(target.isin("L", "R") & support.isin("L", "R"), F.lit(False))
    return F.when(sided & (target == support), "same").when(sided, "opposite").otherwise("center")


def alignment_links(scored: DataFrame, players: DataFrame) -> DataFrame:
    """One row per target and supporting receiver of its play: side, order and route of both, the
    target's outcome and COE, and ``credit``, the COE split evenly over the target's links."""
    routes = filter_not_in(players.filter(F.col("Target") == 0), "Route", [BLOCKING, RUN_FAKE])
    support = replace_sentinel(routes, {"Order_OutsideToInside": "0"}).select(
        *PLAY_KEY, F.col("SideOfCenter").alias("support_side"), route_category("Route").alias("support_route"),
        F.col("Order_OutsideToInside").alias("support_order"),
        F.count(F.lit(1)).over(Window.partitionBy(*PLAY_KEY)).alias("links"))
    targets = scored.select(
        *PLAY_KEY, "PlayerId", F.col("SideOfCenter").alias("target_side"), route_category("Route").alias("target_route"),
        F.col("Order_OutsideToInside").alias("target_order"), "success", "coe")
    return targets.join(support, PLAY_KEY).select(
        *PLAY_KEY, "PlayerId", "target_route", "target_order",
        _side(F.col("target_side"), F.col("support_side")).alias("side"), "support_route", "support_order",
        "success", "coe", (F.col("coe") / F.col("links")).alias("credit"))


LINK = ["target_route", "target_order", "side", "support_route", "support_order"]


def alignment_network(links: DataFrame, min_n: int = 20) -> DataFrame:
    """The links between targets and supporting receivers by route, order and side."""
    return links.groupBy(*LINK).agg(
        F.count(F.lit(1)).alias("n"), F.avg("success").alias("completion_rate"), F.avg("coe").alias("mean_coe"),
        F.avg("credit").alias("credit")).filter(F.col("n") >= min_n)


def receiver_alignment_network_job(spark: SparkSession, folder: str) -> DataFrame:
    """The network of who runs what beside whom; the single links are written, too."""
    out = output_folder(spark, "receiver_alignment_network", folder)
    links = alignment_links(scored_targets(spark, folder, out), read_table(spark, folder, "skill_position_players"))
    links.write.mode("overwrite").parquet(f"{out}/links")
    return _written(spark, alignment_network(spark.read.parquet(f"{out}/links")), out)


# --- route combinations against coverages -----------------------------------------------------------

def combination_coverage(scored: DataFrame, combos: DataFrame, label: Column, min_plays: int = 30,
                         min_n: int = 20) -> DataFrame:
    """Popular route combinations and their completions over expected against every coverage.
    ``label`` names a combination; ``popularity`` ranks all that were seen on ``min_plays`` targets,
    ``rank`` those with ``min_n`` against the coverage."""
    pairs = combos.select(*PLAY_KEY, label.alias("combination")).join(
        scored.select(*PLAY_KEY, "CoverageScheme", "success", "coe"), PLAY_KEY)
    cells = pairs.groupBy("CoverageScheme", "combination").agg(
        F.count(F.lit(1)).alias("n"), F.avg("success").alias("completion_rate"), F.avg("coe").alias("mean_coe"))
    # Combinations are counts of seven categories over a handful of receivers: a few thousand at most.
    plays = cells.groupBy("combination").agg(F.sum("n").alias("plays")).filter(F.col("plays") >= min_plays)
    popular = plays.withColumn("popularity", F.row_number().over(Window.orderBy(F.desc("plays"), "combination")))
    ranked = Window.partitionBy("CoverageScheme", F.col("n") >= min_n).orderBy(ranked_value("mean_coe").desc(), "combination")
    return cells.join(popular, "combination").select(
        "CoverageScheme", "combination", "plays", "popularity", "n", "completion_rate", "mean_coe",
        F.when(F.col("n") >= min_n, F.row_number().over(ranked)).alias("rank"))


def combination_coverage_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The most popular route combinations and which of them beat expectation against which coverage."""
    out = output_folder(spark, "combination_coverage_report", folder)
    combos = route_combinations(clean_routes(read_table(spark, folder, "skill_position_players")))
    return _written(spark, combination_coverage(scored_targets(spark, folder, out), combos, combination_label()), out)


# --- short and deep versions of a route ---------------------------------------------------------------

def route_depth(scored: DataFrame, min_n: int = 20) -> DataFrame:
    """Completions over expected of the short and the deep version of every charted route against every
    coverage. A target is deep if it was thrown further than the lower median of its route. Rows without
    a whole number of yards are left out.

    Depths are whole yards, so a route's median comes from a small table of counts per depth."""
    depth = F.when(F.col("ThrowDepth").rlike("^[+-]?[0-9]+$"), F.expr("try_cast(ThrowDepth AS int)"))
    thrown = scored.withColumn("depth", depth).filter("depth IS NOT NULL")
    counts = thrown.groupBy("Route", "depth").agg(F.count(F.lit(1)).alias("rows"))
    route = Window.partitionBy("Route")
    medians = counts.withColumns({
        "upto": F.sum("rows").over(route.orderBy("depth")), "all": F.sum("rows").over(route)}).filter(
            2 * F.col("upto") >= F.col("all")).groupBy("Route").agg(F.min("depth").alias("median"))
    version = F.when(F.col("depth") > F.col("median"), "deep").otherwise("short")
    return (thrown.join(medians, "Route").groupBy("CoverageScheme", "Route", version.alias("version"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("depth").alias("mean_depth"),
                 F.avg("success").alias("completion_rate"), F.avg("coe").alias("mean_coe"))
            .filter(F.col("n") >= min_n))


def route_depth_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The short and deep versions of each charted route against every coverage."""
    out = output_folder(spark, "route_depth_report", folder)
    return _written(spark, route_depth(scored_targets(spark, folder, out, keep=("ThrowDepth",))), out)


# --- route concepts: two or three routes run together ---------------------------------------------------

def _concepts(routes: Column) -> Column:
    """All choices of two or three entries of a sorted array, each joined by '+', with their number."""
    def after(i: Column) -> Column:
        return F.slice(routes, i + 2, F.size(routes))

    def named(n: int, *parts: Column) -> Column:
        return F.struct(F.concat_ws("+", *parts).alias("concept"), F.lit(n).alias("routes"))

    pairs = F.flatten(F.transform(routes, lambda x, i: F.transform(after(i), lambda y: named(2, x, y))))
    triples = F.flatten(F.transform(routes, lambda x, i: F.flatten(F.transform(
        after(i), lambda y, j: F.transform(after(i + j + 1), lambda z: named(3, x, y, z))))))
    return F.array_distinct(F.concat(pairs, triples))


def play_concepts(routes: DataFrame) -> DataFrame:
    """(play key, concept, routes): every concept of each play, from its cleaned player rows. Repeated
    rows count once; missing routes and the text ``NULL`` are no routes.

    A route that stands more than three times adds nothing new, so a play never holds more entries than
    three times the charted route names, however many rows it has."""
    named = routes.distinct().filter(F.col("Route") != "NULL")
    times = named.groupBy(*PLAY_KEY, "Route").agg(F.least(F.count(F.lit(1)), F.lit(3)).cast("int").alias("times"))
    of_play = times.groupBy(*PLAY_KEY).agg(F.sort_array(F.flatten(F.collect_list(
        F.array_repeat("Route", F.col("times"))))).alias("all"))
    return of_play.select(*PLAY_KEY, F.inline(_concepts(F.col("all"))))


def route_concepts(scored: DataFrame, concepts: DataFrame, min_percent: int = 1) -> DataFrame:
    """Concepts that stand on at least ``min_percent`` percent of all targets, against every coverage
    they met. ``popularity`` ranks concepts of equally many routes by the targets they stand on."""
    total = scored.count()
    cells = scored.select(*PLAY_KEY, "CoverageScheme", "success", "coe").join(concepts, PLAY_KEY).groupBy(
        "CoverageScheme", "concept", "routes").agg(
            F.count(F.lit(1)).alias("n"), F.avg("success").alias("completion_rate"), F.avg("coe").alias("mean_coe"))
    plays = cells.groupBy("concept", "routes").agg(F.sum("n").alias("plays")).filter(
        100 * F.col("plays") >= min_percent * total)
    popular = plays.withColumn("popularity", F.row_number().over(
        Window.partitionBy("routes").orderBy(F.desc("plays"), "concept")))
    return cells.join(popular, ["concept", "routes"]).select(
        "CoverageScheme", "concept", "routes", "plays", "popularity", "n", "completion_rate", "mean_coe")


def route_concept_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The most popular route concepts and how far each beats expectation against each coverage."""
    out = output_folder(spark, "route_concept_report", folder)
    concepts = play_concepts(clean_routes(read_table(spark, folder, "skill_position_players")))
    return _written(spark, route_concepts(scored_targets(spark, folder, out), concepts), out)


# --- run fakes ----------------------------------------------------------------------------------------------

def run_fake_effect(scored: DataFrame, players: DataFrame) -> DataFrame:
    """Completions over expected with and without a run fake on the play, against every coverage.
    ``gain`` is the difference; it and the mean of a side without targets are null."""
    faked = players.filter(F.col("Route") == RUN_FAKE).select(*PLAY_KEY).distinct().withColumn("fake", F.lit(True))
    fake = F.coalesce("fake", F.lit(False))

    def side(test: Column, name: str) -> list[Column]:
        return [F.count(F.when(test, 1)).alias(f"n_{name}"), F.avg(F.when(test, F.col("coe"))).alias(f"coe_{name}")]

    return (scored.join(faked, PLAY_KEY, "left").groupBy("CoverageScheme")
            .agg(*side(fake, "fake"), *side(~fake, "plain"))
            .withColumn("gain", F.col("coe_fake") - F.col("coe_plain")))


def play_action_coe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a run fake opens the routes behind it, per coverage."""
    return _report("play_action_coe", lambda scored: run_fake_effect(
        scored, read_table(spark, folder, "skill_position_players")), spark, folder)
