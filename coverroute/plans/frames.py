"""The analysis frames every report builds on: cleaned routes, route combinations and the
pass-play model frame, plus the stand-in prediction used where no model is fitted.

All joins are equi-joins on the play key (GameID, EventID). A play has a handful of player
rows, so no play key is hot; Spark hash-partitions both sides on the key and adaptive
execution picks the join algorithm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverroute.functions.columns import strict_max
from coverroute.functions.taxonomy import (BLOCKING, MODEL_CATEGORIES, MODEL_DOUBLE_MOVE, PICK,
                                           RUN_FAKE, SUPPORT_CATEGORIES, route_category)
from coverroute.operators.cleaning import (collapse_levels, drop_incomplete, filter_not_in,
                                           replace_sentinel, with_indicator_flags)
from coverroute.operators.reshape import pivot_counts, row_sum
from coverroute.session import materialize
from coverroute.sources.tables import PLAY_KEY

CLEAN_ROUTE_COLUMNS = ["GameID", "EventID", "PlayerId", "OnFieldPosition", "Route", "Target",
                       "Reception", "run_fake", "wr_blocker", "route_category"]


def clean_routes(players: DataFrame) -> DataFrame:
    """Flag run fakes and receiver blocks, drop blocking and run-fake rows, bin the rest.

    ``run_fake`` and ``wr_blocker`` are computed before the rows they describe are removed,
    so the output keeps them for the record even though they are 0 on every kept row (or
    null where the route is missing). A null route is kept and binned ``Other``.
    """
    route, pos = F.col("Route"), F.col("OnFieldPosition")
    wr = F.coalesce(pos.isin("WR", "SWR"), F.lit(False))
    flagged = with_indicator_flags(players, {
        "run_fake": route == F.lit(RUN_FAKE),
        "wr_blocker": (route == F.lit(BLOCKING)) & wr,
    })
    kept = filter_not_in(flagged, "Route", [BLOCKING, RUN_FAKE])
    return kept.withColumn("route_category", route_category("Route")).select(*CLEAN_ROUTE_COLUMNS)


def route_combinations(routes: DataFrame) -> DataFrame:
    """One row per target on a play: the target's category and the counts of each category
    among the play's non-target routes.

    Plays without a non-target route or without a target give no row; a play with two target
    rows gives two. Rows whose ``Other`` count is exactly 6 are removed.
    """
    support = pivot_counts(routes.filter(F.col("Target") == 0), PLAY_KEY, "route_category",
                           SUPPORT_CATEGORIES)
    targets = (routes.filter(F.col("Target") == 1)
               .select(*PLAY_KEY, F.col("route_category").alias("target_route")))
    return (support.join(targets, PLAY_KEY, "inner")
            .filter(F.col("Other") != 6)
            .select(*PLAY_KEY, "target_route", *SUPPORT_CATEGORIES))


def with_route_count(combos: DataFrame) -> DataFrame:
    """Add ``n_routes``: the number of supporting routes on the row's play."""
    return combos.withColumn("n_routes", row_sum(SUPPORT_CATEGORIES))


MODEL_FRAME_COLUMNS = ["GameID", "EventID", "Week", "OffensiveTeam", "DefensiveTeam", "Down",
                       "ToGo", "SideOfField", "StartYard", "Shotgun", "DropType",
                       "CoverageScheme", "PlayerId", "Route", "FastMotion", "SideOfCenter",
                       "Order_OutsideToInside", "score_diff", "route_category", "success"]

# Columns that must be present for a row to enter the model frame (EPA too: it is checked
# before being dropped).
_COMPLETE_COLUMNS = [c for c in MODEL_FRAME_COLUMNS if c not in ("success", "route_category")] + ["EPA"]

_DROP_TYPE_COLLAPSE = {"RPO Move": "RPO", "Designed Rollout Left": "Designed Rollout",
                       "Designed Rollout Right": "Designed Rollout"}


def pass_plays(plays: DataFrame) -> DataFrame:
    """Play rows of thrown passes and sacks, without fumbles by the passer or rusher.

    Text compares: the text ``NULL`` in a fumble column passes, a null value does not.
    """
    return plays.filter((F.col("Attempt") != "NULL") & (F.col("FumbleByPasser") != "1")
                        & (F.col("FumbleByRusher") != "1"))


def play_success(players: DataFrame) -> DataFrame:
    """Per play: whether any player caught the ball; null if one reception is missing."""
    return players.groupBy(*PLAY_KEY).agg(strict_max("Reception").alias("success"))


def model_frame_with(plays: DataFrame, players: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The model frame, optionally keeping extra play columns (such as ``EPA``)."""
    play_cols = ["GameID", "EventID", "Week", "OffensiveTeam", "DefensiveTeam",
                 "OffTeamScoreBefore", "DefTeamScoreBefore", "Down", "ToGo", "SideOfField",
                 "StartYard", "Shotgun", "DropType", "CoverageScheme", "EPA", *keep]
    passes = pass_plays(plays).select(*dict.fromkeys(play_cols))
    targets = players.filter(F.col("Target") == 1).select(
        *PLAY_KEY, "PlayerId", "Route", "FastMotion", "SideOfCenter", "Order_OutsideToInside")
    joined = (passes.join(targets, PLAY_KEY, "inner")
              .withColumn("score_diff", F.col("OffTeamScoreBefore") - F.col("DefTeamScoreBefore")))
    complete = drop_incomplete(joined, _COMPLETE_COLUMNS).filter(F.col("Route") != PICK)
    featured = replace_sentinel(
        complete.withColumn("route_category", route_category("Route", MODEL_DOUBLE_MOVE)),
        {"SideOfCenter": "C", "Order_OutsideToInside": "0"})
    featured = collapse_levels(featured, "DropType", _DROP_TYPE_COLLAPSE)
    with_success = featured.join(play_success(players), PLAY_KEY, "left")
    return with_success.select(*MODEL_FRAME_COLUMNS, *[c for c in keep if c not in MODEL_FRAME_COLUMNS])


def model_frame(plays: DataFrame, players: DataFrame) -> DataFrame:
    """One row per target on a pass play: pre-snap features, the target's route category and
    whether the pass was completed (``success``).

    Repeated play or player rows multiply output rows, as a plain join does; ``success`` is
    the largest reception over all player rows of the play.
    """
    return model_frame_with(plays, players)


def standin_pred(frame: DataFrame, category: str = "route_category",
                 outcome: str = "success", name: str = "pred") -> DataFrame:
    """Add a model-free prediction: the mean outcome of the row's route category.

    The frame feeds both the rates and the join, so it is written once to the checkpoint
    folder rather than computed twice. The category table has one row per route category
    (seven, a fixed vocabulary), so it is broadcast.
    """
    frame = materialize(frame)
    rates = frame.groupBy(category).agg(F.avg(outcome).alias(name))
    return frame.join(F.broadcast(rates), [category], "left")


def play_first_values(plays: DataFrame, columns: list[str], tie: str) -> DataFrame:
    """Per play key: the columns of the play's earliest charted row (smallest ``ChartedAt``,
    ties to the smallest ``tie`` value), computed as one partial aggregation."""
    order = F.struct(F.col("ChartedAt"), F.col(tie), *[F.col(c) for c in columns if c != tie])
    firsts = plays.filter(F.col("GameID").isNotNull() & F.col("EventID").isNotNull()) \
        .groupBy(*PLAY_KEY).agg(F.min(order).alias("_first"))
    return firsts.select(*PLAY_KEY, *[F.col(f"_first.{c}").alias(c) for c in columns])


def play_min_season(plays: DataFrame) -> DataFrame:
    """Per play key: the smallest Season among the play's rows."""
    return plays.groupBy(*PLAY_KEY).agg(F.min("Season").alias("Season"))


__all__ = ["clean_routes", "route_combinations", "model_frame", "model_frame_with",
           "standin_pred", "with_route_count", "play_first_values", "play_min_season",
           "MODEL_CATEGORIES", "SUPPORT_CATEGORIES"]


# The two halves of the model frame's row filter, for jobs that see plays and players apart
# (a stream, for instance). A model-frame row is one qualifying play row paired with one
# qualifying target row of the same play.
_PLAY_COMPLETE = ["GameID", "EventID", "Week", "OffensiveTeam", "DefensiveTeam",
                  "OffTeamScoreBefore", "DefTeamScoreBefore", "Down", "ToGo", "SideOfField",
                  "StartYard", "Shotgun", "DropType", "CoverageScheme", "EPA"]
_TARGET_COMPLETE = ["GameID", "EventID", "PlayerId", "Route", "FastMotion", "SideOfCenter",
                    "Order_OutsideToInside"]


def model_play_rows(plays: DataFrame) -> DataFrame:
    """Play rows that can enter the model frame."""
    return drop_incomplete(pass_plays(plays), _PLAY_COMPLETE)


def model_target_rows(players: DataFrame) -> DataFrame:
    """Target player rows that can enter the model frame, with their route category."""
    targets = drop_incomplete(players.filter(F.col("Target") == 1), _TARGET_COMPLETE)
    return (targets.filter(F.col("Route") != PICK)
            .withColumn("route_category", route_category("Route", MODEL_DOUBLE_MOVE)))


#: Every play column that the model frame depends on.
MODEL_PLAY_COLUMNS = [*_PLAY_COMPLETE, "Attempt", "FumbleByPasser", "FumbleByRusher"]
