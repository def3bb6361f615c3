"""How far early reports can be trusted: what later charting corrections change in them."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverroute.functions.columns import over_expected
from coverroute.plans.frames import MODEL_PLAY_COLUMNS, model_frame
from coverroute.plans.modeling import fitted_rows, glmm_fit
from coverroute.plans.revisions import ORDER_COLUMN
from coverroute.session import materialize, output_folder
from coverroute.sources.tables import PLAY_KEY, read_table

CELL = ["CoverageScheme", "route_category"]


def first_and_current(plays: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The earliest and the latest charted row of every play, with the play key and ``columns``.

    Repeated rows count once. A play whose rows differ at its earliest or at its latest time has no
    single version there and is left out of both. One aggregation finds everything: rows of one time
    are told apart by a hash of all columns, of which the smallest and the greatest must agree.
    """
    others = [c for c in columns if c not in PLAY_KEY]
    time = F.unix_micros(ORDER_COLUMN)
    # Nulls don't enter a hash, so their places are hashed too.
    content = F.xxhash64(*[F.col(c) for c in plays.columns], *[F.col(c).isNull() for c in plays.columns])
    row = F.struct(time.alias("time"), content.alias("content"), *others)
    reverse = F.struct((-time).alias("time"), content.alias("content"))
    keyed = plays.filter(reduce(and_, [F.col(c).isNotNull() for c in (*PLAY_KEY, ORDER_COLUMN)]))
    versions = materialize(
        keyed.groupBy(*PLAY_KEY).agg(F.min(row).alias("first"), F.max(reverse).alias("first_other"),
                                     F.max(row).alias("current"), F.min(reverse).alias("current_other"))
        .filter((F.col("first.content") == F.col("first_other.content"))
                & (F.col("current.content") == F.col("current_other.content")))
        .select(*PLAY_KEY, "first", "current"))
    first, current = (versions.select(*PLAY_KEY, *[F.col(f"{v}.{c}").alias(c) for c in others])
                      for v in ("first", "current"))
    return first, current


def correction_impact(first: DataFrame, current: DataFrame) -> DataFrame:
    """Targets and mean COE of every coverage and route category in two versions of the same plays.

    ``moved_out`` counts the first version's rows whose play isn't in the cell any more, ``moved_in`` the
    current version's rows whose play wasn't in it, so ``current_n = first_n - moved_out + moved_in``. A
    mean over no rows is null. Both versions are scored targets with ``coe``.
    """
    def versioned(scored: DataFrame, now: bool) -> DataFrame:
        return scored.select(*PLAY_KEY, *CELL, "coe", F.lit(now).alias("now"))

    def of(now: bool, value: Column | int) -> Column:
        return F.when(F.col("now") == now, value)

    per_play = versioned(first, False).unionByName(versioned(current, True)).groupBy(*PLAY_KEY, *CELL).agg(
        F.count(of(False, 1)).alias("before"), F.count(of(True, 1)).alias("after"),
        F.sum(of(False, F.col("coe"))).alias("coe_before"), F.sum(of(True, F.col("coe"))).alias("coe_after"))
    moved_out = F.when(F.col("after") == 0, F.col("before")).otherwise(0)
    moved_in = F.when(F.col("before") == 0, F.col("after")).otherwise(0)
    return per_play.groupBy(*CELL).agg(
        F.sum("before").alias("first_n"), F.sum("after").alias("current_n"),
        F.sum(moved_out).alias("moved_out"), F.sum(moved_in).alias("moved_in"),
        F.try_divide(F.sum("coe_before"), F.sum("before")).alias("first_coe"),
        F.try_divide(F.sum("coe_after"), F.sum("after")).alias("current_coe"))


def correction_impact_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """How late corrections change completions over expected per coverage and target route. The base
    model is fitted on the current version and scores both; a level that it never saw has no effect."""
    out = output_folder(spark, "correction_impact_report", folder)
    players = read_table(spark, folder, "skill_position_players")
    first, current = (materialize(fitted_rows(model_frame(plays, players))) for plays in first_and_current(
        read_table(spark, folder, "play_by_play"), MODEL_PLAY_COLUMNS))
    model = glmm_fit(current)
    model.save(spark, f"{out}/model")
    first, current = (model.transform(frame, new_levels="zero").withColumn("coe", over_expected("success", "pred"))
                      for frame in (first, current))
    correction_impact(first, current).write.mode("overwrite").parquet(f"{out}/result")
    return spark.read.parquet(f"{out}/result")
