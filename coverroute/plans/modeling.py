"""Completion-model jobs: fitting, summarising, scoring, holdout evaluation and the
end-to-end reports that use the fitted probability.

The two models of the analysis:

* base: fixed Down, ToGo, SideOfField, StartYard, Shotgun, DropType, FastMotion; crossed random
  intercepts for OffensiveTeam, DefensiveTeam and route_category;
* coverage: the base model without ToGo, plus a random intercept for CoverageScheme.

Jobs that write results take an output folder; the ``*_job`` forms of (spark, folder) write
under the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging
import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverroute.functions.columns import binary_log_loss, inverse_logit
from coverroute.functions.taxonomy import MODEL_DOUBLE_MOVE, SUPPORT_CATEGORIES
from coverroute.operators.glmm import MixedLogit, MixedLogitModel, PairEffects
from coverroute.operators.metrics import log_loss_summary, ranked_value, with_rank
from coverroute.operators.reshape import pivot_counts
from coverroute.operators.sampling import assign_split
from coverroute.operators.separation import terms_without_estimate
from coverroute.plans import reports
from coverroute.plans.frames import (clean_routes, model_frame, play_min_season,
                                     route_combinations, standin_pred)
from coverroute.session import materialize, output_folder, read_if_written, resumable_folder
from coverroute.sources.tables import PLAY_KEY, read_table

log = logging.getLogger(__name__)

BASE_NUMERIC = ["Down", "ToGo", "StartYard", "FastMotion"]
COVERAGE_NUMERIC = ["Down", "StartYard", "FastMotion"]
CATEGORICAL = ["SideOfField", "Shotgun", "DropType"]
BASE_RANDOM = ["OffensiveTeam", "DefensiveTeam", "route_category"]
COVERAGE_RANDOM = ["OffensiveTeam", "DefensiveTeam", "CoverageScheme", "route_category"]
CONSTANT_PRED = 0.67


def base_model(group: str | None = None) -> MixedLogit:
    return MixedLogit(BASE_NUMERIC, CATEGORICAL, BASE_RANDOM, label="success", group=group)


def coverage_model(group: str | None = None) -> MixedLogit:
    return MixedLogit(COVERAGE_NUMERIC, CATEGORICAL, COVERAGE_RANDOM, label="success", group=group)


def _frame(spark: SparkSession, folder: str) -> DataFrame:
    return model_frame(read_table(spark, folder, "play_by_play"),
                       read_table(spark, folder, "skill_position_players"))


def fitted_rows(frame: DataFrame) -> DataFrame:
    return frame.filter(F.col("success").isNotNull())


def fit_effects(model: MixedLogitModel, spark: SparkSession) -> DataFrame:
    return model.effects(spark)


# --- fits --------------------------------------------------------------------------------

def glmm_fit(frame: DataFrame) -> MixedLogitModel:
    """Fit the base model on model-frame rows with a known outcome."""
    return base_model().fit(fitted_rows(frame))


def glmm_fit_coverage(frame: DataFrame) -> MixedLogitModel:
    """Fit the coverage model on model-frame rows with a known outcome."""
    return coverage_model().fit(fitted_rows(frame))


def _fit_job(spark: SparkSession, folder: str, which: str, name: str) -> DataFrame:
    frame = _frame(spark, folder)
    model = glmm_fit(frame) if which == "base" else glmm_fit_coverage(frame)
    root = output_folder(spark, name, folder)
    model.save(spark, f"{root}/model")
    log.info("%s: %s", name, model.status)
    return model.effects(spark)


def glmm_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Effects of the base model (fixed with standard errors, random modes, factor SDs);
    the model is stored for scoring."""
    return _fit_job(spark, folder, "base", "glmm_fit")


def glmm_fit_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_job(spark, folder, "coverage", "glmm_fit_coverage")


def with_play_season(frame: DataFrame, plays: DataFrame) -> DataFrame:
    """Attach each row's Season: the smallest Season among its play's rows."""
    return frame.join(play_min_season(plays), PLAY_KEY, "left")


def fit_per_season(spark: SparkSession, folder: str, name: str) -> MixedLogitModel:
    """The base model fitted separately for every season, all seasons in the same passes; stored
    with the convergence status of each season."""
    plays = read_table(spark, folder, "play_by_play")
    frame = with_play_season(model_frame(plays, read_table(spark, folder, "skill_position_players")), plays)
    model = base_model(group="Season").fit(fitted_rows(frame))
    log.info("%s: %s", name, model.status)
    model.save(spark, f"{output_folder(spark, name, folder)}/model")
    return model


def glmm_fit_per_season_job(spark: SparkSession, folder: str) -> DataFrame:
    effects = fit_per_season(spark, folder, "glmm_fit_per_season").effects(spark, with_group=True)
    return effects.select(F.col("group").cast("int").alias("Season"), "effect", "term", "level",
                          "estimate", "std_error")


def route_effects_by_season_job(spark: SparkSession, folder: str) -> DataFrame:
    """Route, offence and defence effects of every season with their uncertainty."""
    effects = fit_per_season(spark, folder, "route_effects_by_season").random_effects(spark)
    return effects.select(F.col("group").cast("int").alias("Season"), F.col("term").alias("factor"),
                          "level", F.col("estimate").alias("effect"), "cond_sd")


def specific_route_effects(frame: DataFrame) -> tuple[DataFrame, MixedLogitModel]:
    """How far each charted route is from its category: the base model with one more random intercept
    per route, nested in the route's category.

    One row per route with its effect and that of its category, both in log-odds. Routes of one
    category whose effects have different signs were hidden behind each other by the binning.
    """
    rows = fitted_rows(frame)
    model = MixedLogit(BASE_NUMERIC, CATEGORICAL, [*BASE_RANDOM, "Route"], label="success").fit(rows)
    effects = model.random_effects(frame.sparkSession)
    of = {term: effects.filter(F.col("term") == term).select(
        F.col("level").alias(term), F.col("estimate").alias(name), F.col("cond_sd").alias(f"{name}_sd"))
        for term, name in (("Route", "route_effect"), ("route_category", "category_effect"))}
    counts = rows.groupBy("Route", "route_category").agg(F.count(F.lit(1)).alias("n"))
    result = counts.join(of["Route"], "Route").join(of["route_category"], "route_category").select(
        "Route", "route_category", "n", "category_effect", "route_effect", F.col("route_effect_sd").alias("cond_sd"))
    return result, model


def specific_route_effects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Effects of single routes within their categories; the model is stored with its status."""
    result, model = specific_route_effects(materialize(_frame(spark, folder)))
    model.save(spark, f"{output_folder(spark, 'specific_route_effects', folder)}/model")
    log.info("specific_route_effects: %s", model.status)
    return result


def supporting_route_effects(frame: DataFrame, routes: DataFrame) -> tuple[DataFrame, MixedLogitModel]:
    """How much each supporting route raises or lowers the chance of completing each target route.

    The base model with a random effect for every pair of a target and a supporting category, which a play
    has as often as it has such supporting routes. ``frame`` is the model frame, ``routes`` the cleaned
    routes. One row per pair that occurs: ``n`` plays with it, its ``effect`` in log-odds and ``cond_sd``.
    Plays without a supporting route take part without such an effect; those with six uncategorised
    supporting routes, which were hardly charted, are left out.
    """
    support = pivot_counts(routes.filter(F.col("Target") == 0), PLAY_KEY, "route_category", SUPPORT_CATEGORIES)
    rows = materialize(fitted_rows(frame).join(support, PLAY_KEY, "left").fillna(0, list(SUPPORT_CATEGORIES))
                       .filter(F.col("Other") != 6))
    pairs = PairEffects("supporting_route", "route_category", list(SUPPORT_CATEGORIES))
    model = MixedLogit(BASE_NUMERIC, CATEGORICAL, BASE_RANDOM, label="success", pairs=pairs).fit(rows)
    counts = (rows.groupBy("route_category").agg(*[F.count_if(F.col(c) > 0).alias(c) for c in SUPPORT_CATEGORIES])
              .unpivot("route_category", list(SUPPORT_CATEGORIES), "Supporting_Route", "n").filter("n > 0"))
    effects = model.random_effects(frame.sparkSession).filter(F.col("term") == pairs.name)
    result = counts.join(effects, F.concat_ws(":", "route_category", "Supporting_Route") == F.col("level")).select(
        F.when(F.col("route_category") == MODEL_DOUBLE_MOVE, "DoubleMove").otherwise(F.col("route_category")).alias("target_route"),
        "Supporting_Route", "n", F.col("estimate").alias("effect"), "cond_sd")
    return result, model


def supporting_route_effects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Effects of supporting routes on each target route; the model is stored with its status."""
    routes = clean_routes(read_table(spark, folder, "skill_position_players"))
    result, model = supporting_route_effects(_frame(spark, folder), routes)
    model.save(spark, f"{output_folder(spark, 'supporting_route_effects', folder)}/model")
    log.info("supporting_route_effects: %s", model.status)
    return result


#: The fixed terms of the base model in the order in which a term may repeat earlier ones.
FIXED_TERMS = ["Down", "ToGo", "SideOfField", "StartYard", "Shotgun", "DropType", "FastMotion"]


def fit_status_by_season(frame: DataFrame) -> DataFrame:
    """Which seasons' effects can be compared: for the base model of every season its rows, whether and
    after how many passes it converged, the log-likelihood reached, and the fixed terms without a finite
    estimate. ``frame`` is the model frame with a Season; it is read several times."""
    rows = fitted_rows(frame)
    fit = base_model(group="Season").fit(rows).fit
    missing = terms_without_estimate(rows, FIXED_TERMS, CATEGORICAL, "success", "Season")
    status = [(int(r.group), int(r.rows), r.status == "converged", int(r.passes), -r.deviance / 2, missing.get(r.group, []))
              for r in fit.itertuples(index=False)]
    return frame.sparkSession.createDataFrame(
        status, "Season int, rows long, converged boolean, passes int, log_likelihood double, no_estimate array<string>")


def fit_status_by_season_job(spark: SparkSession, folder: str) -> DataFrame:
    plays = read_table(spark, folder, "play_by_play")
    frame = with_play_season(model_frame(plays, read_table(spark, folder, "skill_position_players")), plays)
    return fit_status_by_season(materialize(frame))


# --- summary -----------------------------------------------------------------------------

def _normal_two_sided_p(z: float) -> float | None:
    if z is None or math.isnan(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def glmm_summary(model: MixedLogitModel, fitted: DataFrame, name: str) -> DataFrame:
    """Summary rows of one fitted model: coefficient table, variances, fit statistics and
    quantiles of the Pearson residuals over the fitted rows."""
    spark = fitted.sparkSession
    rows = []
    for r in model.fixed.itertuples(index=False):
        label = r.term if r.level is None else f"{r.term}{r.level}"
        z = r.estimate / r.std_error if r.std_error and r.std_error > 0 else None
        rows.append((name, "coef", label, float(r.estimate), float(r.std_error),
                     z, _normal_two_sided_p(z), None))
    for r in model.sd.itertuples(index=False):
        rows.append((name, "variance", r.term, float(r.estimate) ** 2, None, None, None, int(r.levels)))
    fit = model.fit.iloc[0]
    deviance, n, k = float(fit["deviance"]), float(fit["rows"]), int(fit["k"])
    loglik = -0.5 * deviance
    for stat, value in [("logLik", loglik), ("AIC", -2 * loglik + 2 * k),
                        ("BIC", -2 * loglik + k * math.log(n)), ("deviance", deviance),
                        ("N", n), ("k", float(k))]:
        rows.append((name, "fit", stat, float(value), None, None, None, None))
    schema = ("model string, kind string, name string, value double, std_error double, "
              "z double, p double, levels bigint")
    small = spark.createDataFrame(rows, schema)
    p = model.transform(fitted, output="_p", new_levels="zero", check=False)
    resid = (F.col("success") - F.col("_p")) / F.sqrt(F.col("_p") * (F.lit(1.0) - F.col("_p")))
    q = (p.select(resid.alias("_r"))
         .agg(F.min("_r").alias("Min"),
              F.percentile_approx("_r", [0.25, 0.5, 0.75], 100000).alias("_q"),
              F.max("_r").alias("Max")))
    resid_rows = q.select(F.stack(
        F.lit(5), F.lit("Min"), F.col("Min"), F.lit("1Q"), F.col("_q")[0],
        F.lit("Median"), F.col("_q")[1], F.lit("3Q"), F.col("_q")[2], F.lit("Max"), F.col("Max")
    ).alias("name", "value")).select(
        F.lit(name).alias("model"), F.lit("resid").alias("kind"), "name", "value",
        F.lit(None).cast("double").alias("std_error"), F.lit(None).cast("double").alias("z"),
        F.lit(None).cast("double").alias("p"), F.lit(None).cast("long").alias("levels"))
    return small.unionByName(resid_rows)


def glmm_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    frame = fitted_rows(_frame(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    base = base_model().fit(frame)
    cov = coverage_model().fit(frame)
    out = glmm_summary(base, frame, "base").unionByName(glmm_summary(cov, frame, "coverage"))
    path = f"{output_folder(spark, 'glmm_summary', folder)}/summary"
    out.write.mode("overwrite").parquet(path)
    frame.unpersist()
    return spark.read.parquet(path)


# --- prediction --------------------------------------------------------------------------

def glmm_predict(frame: DataFrame) -> DataFrame:
    """Fit the base model on weeks 1-9 and score weeks 10-17; an unseen level fails the job
    before anything is written, naming the column and level."""
    train = fitted_rows(frame.filter(F.col("Week").between(1, 9)))
    model = base_model().fit(train)
    scored = model.transform(frame.filter(F.col("Week").between(10, 17)), new_levels="error")
    return scored.select("GameID", "EventID", "PlayerId", "Week", "pred")


def glmm_predict_job(spark: SparkSession, folder: str) -> DataFrame:
    return glmm_predict(_frame(spark, folder))


def glmm_predict_new_levels(frame: DataFrame, plays: DataFrame) -> DataFrame:
    """Fit the coverage model on all seasons but the latest and score the latest season;
    unseen levels contribute 0."""
    seasoned = with_play_season(frame, plays).persist(StorageLevel.MEMORY_AND_DISK)
    latest = seasoned.agg(F.max("Season")).collect()[0][0]
    model = coverage_model().fit(fitted_rows(seasoned.filter(F.col("Season") < latest)))
    scored = model.transform(seasoned.filter(F.col("Season") == latest), output="pred_coverage",
                             new_levels="zero")
    return scored.select("GameID", "EventID", "PlayerId", "pred_coverage")


def glmm_predict_new_levels_job(spark: SparkSession, folder: str) -> DataFrame:
    plays = read_table(spark, folder, "play_by_play")
    frame = model_frame(plays, read_table(spark, folder, "skill_position_players"))
    return glmm_predict_new_levels(frame, plays)


def log_odds(name: str) -> Column:
    """Log-odds of a probability column; infinite at 0 and 1."""
    p = F.col(name)
    return (F.when(p >= 1, F.lit(math.inf)).when(p <= 0, F.lit(-math.inf))
            .otherwise(F.log(F.try_divide(p, 1 - p))))


def logit_to_probability_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log-odds of each model-frame row's route-category completion rate, and the inverse
    logit that turns them back into probabilities (a round trip over real rows)."""
    scored = standin_pred(_frame(spark, folder))
    return scored.select("GameID", "EventID", "PlayerId", "route_category",
                         log_odds("pred").alias("log_odds"),
                         inverse_logit(log_odds("pred")).alias("probability"))


# --- evaluation --------------------------------------------------------------------------

def train_test_split(frame: DataFrame, fraction: float = 0.7, seed: int | None = None) -> DataFrame:
    kwargs = {} if seed is None else {"seed": seed}
    return assign_split(frame, PLAY_KEY, fraction, **kwargs)


def train_test_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Assign model-frame rows to training or testing by play key; both sides are written
    as tables."""
    split = train_test_split(_frame(spark, folder)).select("GameID", "EventID", "PlayerId", "is_train")
    root = output_folder(spark, "train_test_split", folder)
    split.write.mode("overwrite").parquet(f"{root}/assignment")
    assigned = spark.read.parquet(f"{root}/assignment")
    assigned.filter("is_train").drop("is_train").write.mode("overwrite").parquet(f"{root}/train")
    assigned.filter("NOT is_train").drop("is_train").write.mode("overwrite").parquet(f"{root}/test")
    return assigned.select("GameID", "EventID", "PlayerId", "is_train")


def log_loss_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log-loss of the stand-in prediction (route-category completion rate)."""
    return log_loss_summary(standin_pred(_frame(spark, folder)), "success", "pred")


def baseline_log_loss(frame: DataFrame, p: float = CONSTANT_PRED) -> DataFrame:
    """Log-loss of a constant prediction over rows with a known outcome."""
    rows = fitted_rows(frame)
    loss = binary_log_loss(F.col("success"), F.lit(p))
    return rows.agg(F.avg(loss).alias("log_loss"), F.count(F.lit(1)).alias("rows"),
                    F.avg("success").alias("mean_success"))


def baseline_log_loss_job(spark: SparkSession, folder: str) -> DataFrame:
    return baseline_log_loss(_frame(spark, folder))


def holdout_evaluation(frame: DataFrame, out: str | None = None) -> DataFrame:
    """Fit both models on the training plays and compare held-out log-loss with the
    constant 0.67."""
    spark = frame.sparkSession
    split = train_test_split(fitted_rows(frame)).persist(StorageLevel.MEMORY_AND_DISK)
    if out:
        split.select("GameID", "EventID", "PlayerId", "is_train").write.mode("overwrite") \
            .parquet(f"{out}/assignment")
    train, test = split.filter("is_train"), split.filter("NOT is_train")
    base = base_model().fit(train)
    cov = coverage_model().fit(train)
    if out:
        base.save(spark, f"{out}/base_model")
        cov.save(spark, f"{out}/coverage_model")
        glmm_summary(base, train, "base").unionByName(glmm_summary(cov, train, "coverage")) \
            .write.mode("overwrite").parquet(f"{out}/model_summaries")
    scored = cov.transform(base.transform(test, "p_base", new_levels="zero"), "p_cov",
                           new_levels="zero")
    result = scored.agg(
        F.avg(binary_log_loss("success", "p_base")).alias("base"),
        F.avg(binary_log_loss("success", "p_cov")).alias("coverage"),
        F.avg(binary_log_loss(F.col("success"), F.lit(CONSTANT_PRED))).alias("constant"),
        F.count(F.lit(1)).alias("test_rows"))
    long = result.select(F.stack(F.lit(3), F.lit("base"), F.col("base"), F.lit("coverage"),
                                 F.col("coverage"), F.lit("constant"), F.col("constant"))
                         .alias("model", "log_loss"), "test_rows")
    if out:
        long.write.mode("overwrite").parquet(f"{out}/result")
        split.unpersist()
        return spark.read.parquet(f"{out}/result")
    return long


def holdout_evaluation_job(spark: SparkSession, folder: str) -> DataFrame:
    return holdout_evaluation(_frame(spark, folder), output_folder(spark, "holdout_evaluation", folder))


FOREST_FACTORS = [*CATEGORICAL, "OffensiveTeam", "DefensiveTeam", "CoverageScheme", "route_category"]
#: Fewest training rows of a forest that are worth a task of their own.
FOREST_TASK_ROWS = 20_000


def completion_forest(train: DataFrame, trees: int = 80, depth: int = 7, seed: int = 2021) -> PipelineModel:
    """A random forest for the probability of a completion, from the columns of both mixed models. Each
    factor has one code for all levels that the training rows lack. Where a row stands in each tree is kept
    from one level to the next, so that it needn't descend every tree anew."""
    codes = [f"{c}_code" for c in FOREST_FACTORS]
    index = StringIndexer(inputCols=FOREST_FACTORS, outputCols=codes, handleInvalid="keep",
                          stringOrderType="alphabetAsc").fit(train)
    most_levels = max(len(labels) for labels in index.labelsArray) + 1
    forest = RandomForestClassifier(labelCol="success", numTrees=trees, maxDepth=depth, minInstancesPerNode=20,
                                    maxBins=max(32, most_levels), subsamplingRate=0.7, seed=seed,
                                    cacheNodeIds=True)
    return Pipeline(stages=[index, VectorAssembler(inputCols=[*BASE_NUMERIC, *codes], outputCol="features"), forest]).fit(train)


def dealt_evenly(rows: DataFrame) -> DataFrame:
    """The rows in equal parts, four per core if there are enough. Growing a forest passes over them once
    for each level of its trees, and every pass lasts as long as its slowest core. Rows are dealt by play and
    sorted, since a forest draws them by their place."""
    tasks = min(4 * rows.sparkSession.sparkContext.defaultParallelism, rows.count() // FOREST_TASK_ROWS)
    return rows.repartition(tasks, *PLAY_KEY).sortWithinPartitions(*PLAY_KEY, "PlayerId") if tasks > 1 else rows


def random_forest_comparison(frame: DataFrame) -> DataFrame:
    """Held-out log-loss of a random forest, the base model and the constant 0.67, all over the same
    test plays. Both models are fitted on the training plays only; a level that these lack has no
    effect in the base model."""
    split = materialize(train_test_split(fitted_rows(frame)))
    train, test = split.filter("is_train"), split.filter("NOT is_train")
    base, forest = base_model().fit(train), completion_forest(dealt_evenly(train))
    scored = forest.transform(base.transform(test, "p_base", new_levels="zero"))
    # A forest that saw no completion has a single class.
    by_forest = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
    losses = {"random_forest": by_forest, "base": F.col("p_base"), "constant": F.lit(CONSTANT_PRED)}
    row = scored.agg(F.count(F.lit(1)).alias("test_rows"), *[
        F.avg(binary_log_loss(F.col("success"), p)).alias(name) for name, p in losses.items()])
    return row.unpivot(["test_rows"], list(losses), "model", "log_loss").select("model", "log_loss", "test_rows")


def random_forest_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    return random_forest_comparison(_frame(spark, folder))


def scored_plays(frame: DataFrame) -> tuple[DataFrame, MixedLogitModel, MixedLogitModel]:
    """Every model-frame row with the base (``pred``) and coverage (``pred_coverage``)
    probabilities, both models fitted on the rows with a known outcome. A level never seen
    in fitting contributes 0."""
    base = base_model().fit(fitted_rows(frame))
    cov = coverage_model().fit(fitted_rows(frame))
    scored = cov.transform(base.transform(frame, "pred", new_levels="zero"), "pred_coverage",
                           new_levels="zero")
    return scored, base, cov


def scored_plays_job(spark: SparkSession, folder: str) -> DataFrame:
    frame = _frame(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    scored, _, _ = scored_plays(frame)
    path = f"{output_folder(spark, 'scored_plays', folder)}/scored"
    scored.write.mode("overwrite").parquet(path)
    frame.unpersist()
    return spark.read.parquet(path)


def coverage_model_coe_leaderboard(scored: DataFrame, min_n: int = 20) -> DataFrame:
    """COE per coverage and target-route pair under both fitted models, side by side.

    ``coe_base`` uses the base model's probability, ``coe_coverage`` the coverage model's,
    which has its own random intercept per coverage; ``absorbed`` is their difference, the part
    of a cell's COE that the coverage effect explains. Pairs with fewer than ``min_n`` rows
    with a known outcome are left out; rank 1 is the highest ``coe_coverage``, ties by label.
    """
    rows = scored.filter(F.col("success").isNotNull())
    agg = (rows.groupBy("CoverageScheme", "route_category")
           .agg(F.count(F.lit(1)).alias("n"),
                F.avg(F.col("success") - F.col("pred")).alias("coe_base"),
                F.avg(F.col("success") - F.col("pred_coverage")).alias("coe_coverage"))
           .filter(F.col("n") >= F.lit(min_n))
           .withColumn("absorbed", F.col("coe_base") - F.col("coe_coverage")))
    ranked = with_rank(agg, [ranked_value("coe_coverage").desc(), F.col("CoverageScheme").asc(),
                                     F.col("route_category").asc()])
    return ranked.select("CoverageScheme", "route_category", "n", "coe_base", "coe_coverage",
                         "absorbed", F.col("rank").cast("int"))


def coverage_model_coe_leaderboard_job(spark: SparkSession, folder: str) -> DataFrame:
    frame = _frame(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    scored, _, _ = scored_plays(frame)
    path = f"{output_folder(spark, 'coverage_model_coe_leaderboard', folder)}/scored"
    scored.write.mode("overwrite").parquet(path)
    frame.unpersist()
    return coverage_model_coe_leaderboard(spark.read.parquet(path))


# --- weekly scoring with a stored model -----------------------------------------------------

def stored_model(spark: SparkSession, path: str) -> MixedLogitModel | None:
    """The model saved at ``path``; None if there is none or its save was cut short (its last
    part is missing), so that it is fitted again."""
    meta = read_if_written(spark, f"{path}/complete", "groups long")
    return MixedLogitModel.load(spark, path) if meta is not None and not meta.isEmpty() else None


def weekly_scoring_append(frame: DataFrame, plays: DataFrame, root: str,
                          batch_weeks: int | None = None) -> DataFrame:
    """Score weeks 10 and later with a base model fitted once on weeks 1-9 and stored.

    Each (Season, Week) is its own output partition; a batch replaces exactly the
    partitions it writes (dynamic partition overwrite), and finished weeks are recorded in a
    small table after their data is written, so a restarted job skips them and a job stopped
    between the two steps simply rewrites that week. ``batch_weeks`` limits how many weeks one
    write handles (all pending weeks by default).
    """
    spark = frame.sparkSession
    model_path, out, done_path = f"{root}/model", f"{root}/scored", f"{root}/finished_weeks"
    seasoned = with_play_season(frame, plays)
    model = stored_model(spark, model_path)
    if model is None:
        model = base_model().fit(fitted_rows(seasoned.filter(F.col("Week").between(1, 9))))
        model.save(spark, model_path)
    late = seasoned.filter(F.col("Week") >= 10)
    weeks = sorted((r[0], r[1]) for r in late.select("Season", "Week").distinct().collect())
    finished = read_if_written(spark, done_path, "Season int, Week int")
    done = {(r[0], r[1]) for r in finished.collect()} if finished is not None else set()
    pending = [w for w in weeks if w not in done]
    step = batch_weeks or max(len(pending), 1)
    for i in range(0, len(pending), step):
        batch = pending[i:i + step]
        cond = F.lit(False)
        for season, week in batch:
            cond = cond | ((F.col("Season") == season) & (F.col("Week") == week))
        scored = model.transform(late.filter(cond), new_levels="zero")
        (scored.select("GameID", "EventID", "PlayerId", "pred", "Season", "Week")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("Season", "Week").parquet(out))
        spark.createDataFrame(batch, "Season int, Week int").write.mode("append").parquet(done_path)
    if not weeks:
        return late.select("GameID", "EventID", "PlayerId", "Season", "Week",
                           F.lit(None).cast("double").alias("pred")).limit(0)
    return spark.read.parquet(out).select("GameID", "EventID", "PlayerId",
                                          F.col("Season").cast("int"), F.col("Week").cast("int"),
                                          "pred")


def weekly_scoring_append_job(spark: SparkSession, folder: str) -> DataFrame:
    plays = read_table(spark, folder, "play_by_play")
    frame = model_frame(plays, read_table(spark, folder, "skill_position_players"))
    return weekly_scoring_append(frame, plays, resumable_folder(
        spark, "weekly_scoring_append", folder, ["play_by_play", "skill_position_players"]))


# --- end-to-end reports with the fitted model -------------------------------------------------

def fitted_scored_frame(frame: DataFrame) -> tuple[DataFrame, MixedLogitModel]:
    """The model frame with ``pred`` from the base model fitted on all of it."""
    model = glmm_fit(frame)
    return model.transform(frame, "pred", new_levels="zero"), model


def target_route_coe_report(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Model frame, base-model fit on all of it, scored plays, then COE per coverage and
    target route ranked within coverage (one SD band, at least 20 rows)."""
    frame = _frame(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    scored, model = fitted_scored_frame(frame)
    model.save(spark, f"{out}/model")
    scored.write.mode("overwrite").parquet(f"{out}/scored_plays")
    scored = spark.read.parquet(f"{out}/scored_plays")
    reports.coe_by_coverage(scored).write.mode("overwrite").parquet(f"{out}/result")
    frame.unpersist()
    return spark.read.parquet(f"{out}/result")


def target_route_coe_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return target_route_coe_report(spark, folder, output_folder(spark, "target_route_coe_report", folder))


def supporting_route_credit_report(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Cleaned routes, route combinations, base-model fit on the whole model frame, then the
    supporting-route credit per target and supporting route."""
    players = read_table(spark, folder, "skill_position_players")
    clean_routes(players).write.mode("overwrite").parquet(f"{out}/clean_routes")
    routes = spark.read.parquet(f"{out}/clean_routes")
    route_combinations(routes).write.mode("overwrite").parquet(f"{out}/route_combinations")
    combos = spark.read.parquet(f"{out}/route_combinations")
    frame = _frame(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    scored, model = fitted_scored_frame(frame)
    model.save(spark, f"{out}/model")
    reports.supporting_route_coe(combos, scored).write.mode("overwrite").parquet(f"{out}/result")
    frame.unpersist()
    return spark.read.parquet(f"{out}/result")


def supporting_route_credit_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return supporting_route_credit_report(spark, folder,
                                          output_folder(spark, "supporting_route_credit_report", folder))


STABILITY_COMPARISONS = [
    ("target", "odd_even", "stability_target_odd_even"),
    ("target", "halves", "stability_target_halves"),
    ("support", "odd_even", "stability_support_odd_even"),
    ("support", "halves", "stability_support_halves"),
]


def stability_tables(combos: DataFrame, scored: DataFrame) -> dict[str, DataFrame]:
    """The four paired-group tables for a scored model frame, from one aggregation per metric."""
    sums = {"target": (materialize(reports.target_sums(scored)), reports.TARGET_KEYS),
            "support": (materialize(reports.support_week_sums(combos, scored)), reports.SUPPORT_KEYS)}
    return {name: reports.split_weeks(*sums[metric], split)
            for metric, split, name in STABILITY_COMPARISONS}


def metric_stability_report(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Both COE metrics' split-half stability with the fitted base model: one row per
    comparison with the number of kept pairs and the rounded R-squared."""
    frame = _frame(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    scored, model = fitted_scored_frame(frame)
    model.save(spark, f"{out}/model")
    scored.write.mode("overwrite").parquet(f"{out}/scored_plays")
    scored = spark.read.parquet(f"{out}/scored_plays")
    combos = route_combinations(clean_routes(read_table(spark, folder, "skill_position_players")))
    parts = []
    for (metric, split, name), table in zip(STABILITY_COMPARISONS,
                                            stability_tables(combos, scored).values()):
        table.write.mode("overwrite").parquet(f"{out}/{name}")
        t = spark.read.parquet(f"{out}/{name}")
        parts.append(t.agg(F.count(F.lit(1)).alias("pairs"), F.max("r_squared").alias("r_squared"))
                     .select(F.lit(metric).alias("metric"), F.lit(split).alias("split"),
                             "pairs", "r_squared"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    result.write.mode("overwrite").parquet(f"{out}/result")
    frame.unpersist()
    return spark.read.parquet(f"{out}/result")


def metric_stability_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return metric_stability_report(spark, folder, output_folder(spark, "metric_stability_report", folder))


def _scored_by_base_model(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Route combinations, and the model frame with the base model's probability, both written."""
    plays = read_table(spark, folder, "play_by_play")
    players = read_table(spark, folder, "skill_position_players")
    frame = materialize(with_play_season(model_frame(plays, players), plays))
    scored, model = fitted_scored_frame(frame)
    model.save(spark, f"{out}/model")
    scored.write.mode("overwrite").parquet(f"{out}/scored_plays")
    return route_combinations(clean_routes(players)), spark.read.parquet(f"{out}/scored_plays")


def supporting_route_coe_by_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which supporting routes help against which coverage, with the fitted base model."""
    out = output_folder(spark, "supporting_route_coe_by_coverage", folder)
    result = reports.supporting_route_coe_by_coverage(*_scored_by_base_model(spark, folder, out))
    result.write.mode("overwrite").parquet(f"{out}/result")
    return spark.read.parquet(f"{out}/result")


def season_stability_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether completions over expected repeat from one season to the next, for both metrics."""
    out = output_folder(spark, "season_stability_report", folder)
    combos, scored = _scored_by_base_model(spark, folder, out)
    scored = scored.filter(F.col("success").isNotNull())
    parts = []
    for metric, sums, keys in (
            ("target", reports.target_sums(scored, "Season"), reports.TARGET_KEYS),
            ("support", reports.support_season_sums(combos, scored), reports.SUPPORT_KEYS)):
        sums.write.mode("overwrite").parquet(f"{out}/{metric}_groups")
        parts.append(reports.season_stability(spark.read.parquet(f"{out}/{metric}_groups"), keys, metric))
    parts[0].unionByName(parts[1]).write.mode("overwrite").parquet(f"{out}/result")
    return spark.read.parquet(f"{out}/result")


__all__ = ["glmm_fit", "glmm_fit_coverage", "glmm_summary", "glmm_predict",
           "glmm_predict_new_levels", "holdout_evaluation", "scored_plays",
           "weekly_scoring_append", "target_route_coe_report", "supporting_route_credit_report",
           "metric_stability_report", "baseline_log_loss", "train_test_split"]
