"""Jobs of (spark, data set folder) for the analysis frames themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverroute.plans.frames import clean_routes, model_frame, route_combinations
from coverroute.sources.tables import read_table


def clean_routes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Player rows without blocks and run fakes, flagged and binned into route categories."""
    return clean_routes(read_table(spark, folder, "skill_position_players"))


def route_combinations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per target on a play: its route category and the supporting-route counts."""
    return route_combinations(clean_routes(read_table(spark, folder, "skill_position_players")))


def model_frame_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per target on a pass play with pre-snap features and the outcome."""
    return model_frame(read_table(spark, folder, "play_by_play"),
                       read_table(spark, folder, "skill_position_players"))
