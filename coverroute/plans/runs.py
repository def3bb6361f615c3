"""One whole analysis run, from the four raw tables to every written result, restartable.

Every output is written under one run folder; its completion is recorded afterwards as a
one-row marker table ``_complete/<output>`` holding the row count. A restarted run skips
outputs that have a marker and rewrites the others (writes overwrite, so a half-written
output is replaced). Later steps read earlier outputs back from the run folder, so the models
are fitted once, and a restart after the fit does not refit.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coverroute.operators.glmm import MixedLogit, MixedLogitModel
from coverroute.plans import reports
from coverroute.plans.frames import clean_routes, model_frame, route_combinations
from coverroute.plans.modeling import (STABILITY_COMPARISONS, base_model, coverage_model,
                                       fitted_rows, holdout_evaluation, stored_model)
from coverroute.session import read_if_written, resumable_folder
from coverroute.sources import loaders
from coverroute.sources.tables import SCHEMAS, apply_schema

log = logging.getLogger(__name__)

MARKER_SCHEMA = "output string, rows long"


class Run:
    """Bookkeeping of one run folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def marker(self, name: str) -> str:
        return f"{self.root}/_complete/{name}"

    def is_complete(self, name: str) -> bool:
        marker = read_if_written(self.spark, self.marker(name), MARKER_SCHEMA)
        return marker is not None and not marker.isEmpty()

    def step(self, name: str, build: Callable[[], DataFrame],
             partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``build()`` as output ``name`` unless it is already complete."""
        if self.is_complete(name):
            log.info("run step %s already complete", name)
        else:
            writer = build().write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(self.path(name))
            self.mark(name)
        return self.spark.read.parquet(self.path(name))

    def mark(self, name: str) -> None:
        rows = self.spark.read.parquet(self.path(name)).count()
        self.spark.createDataFrame([(name, rows)], MARKER_SCHEMA) \
            .write.mode("overwrite").parquet(self.marker(name))

    def done(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/_complete/*").select("output", "rows")


def season_analysis_run(spark: SparkSession, raw_folder: str, run_root: str) -> DataFrame:
    """Load, clean, model and report one data set; returns one row per written output with
    its row count."""
    run = Run(spark, run_root)
    raw = {n: spark.read.parquet(f"{raw_folder.rstrip('/')}/{n}.parquet") for n in SCHEMAS}

    def loaded(name: str, fn) -> DataFrame:
        if not run.is_complete(name):
            fn()
            run.mark(name)
        return run.spark.read.parquet(run.path(name))

    games = loaded("load_game_info", lambda: loaders.load_game_info(
        raw["game_info"], run.path("load_game_info"), run.path("_quarantine/game_info")))
    plays = loaded("load_play_by_play", lambda: loaders.load_play_by_play(
        raw["play_by_play"], run.path("load_play_by_play"), run.path("_quarantine/play_by_play")))
    plays = apply_schema(plays, SCHEMAS["play_by_play"])
    players = loaded("load_skill_position_players", lambda: loaders.load_skill_position_players(
        raw["skill_position_players"], plays, run.path("load_skill_position_players"),
        run.path("_quarantine/skill_position_players")))
    players = apply_schema(players, SCHEMAS["skill_position_players"])
    loaded("load_player_total_points", lambda: loaders.load_player_total_points(
        raw["player_total_points"], run.path("load_player_total_points"),
        run.path("_quarantine/player_total_points")))
    del games

    # routes are cleaned as charted, rows of plays unknown to the play table included
    charted = apply_schema(raw["skill_position_players"], SCHEMAS["skill_position_players"])
    routes = run.step("clean_routes", lambda: clean_routes(charted))
    combos = run.step("route_combinations", lambda: route_combinations(routes))
    frame = run.step("model_frame", lambda: model_frame(plays, players))

    def fitted(name: str, estimator: MixedLogit) -> MixedLogitModel:
        """The model of this run: loaded if a stopped run already saved it."""
        model = stored_model(spark, run.path(f"_models/{name}"))
        if model is None:
            model = estimator.fit(fitted_rows(frame))
            model.save(spark, run.path(f"_models/{name}"))
        return model

    def score() -> DataFrame:
        base, cov = fitted("base", base_model()), fitted("coverage", coverage_model())
        return cov.transform(base.transform(frame, "pred", new_levels="zero"), "pred_coverage",
                             new_levels="zero")

    scored = run.step("scored_plays", score)
    if not run.is_complete("holdout_evaluation"):
        holdout_evaluation(frame, run.path("_holdout"))
    run.step("holdout_evaluation", lambda: spark.read.parquet(run.path("_holdout/result")))
    run.step("coe_leaderboard", lambda: reports.coe_leaderboard(scored))
    run.step("coe_by_coverage", lambda: reports.coe_by_coverage(scored))
    run.step("supporting_route_coe", lambda: reports.supporting_route_coe(combos, scored))
    for metric, split, name in STABILITY_COMPARISONS:
        if metric == "target":
            run.step(name, lambda s=split: reports.stability_target(scored, s))
        else:
            run.step(name, lambda s=split: reports.stability_support(combos, scored, s))
    return run.done()


def season_analysis_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """A run of a data set in its own output folder; rerunning resumes it and skips finished
    outputs."""
    return season_analysis_run(spark, folder, resumable_folder(spark, "season_analysis_run", folder, list(SCHEMAS)))


__all__ = ["season_analysis_run", "Run"]
