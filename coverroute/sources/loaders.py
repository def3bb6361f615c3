"""Loaders: raw charting tables to clean tables, with failing rows quarantined.

Each loader applies the declared schema by column name, tags every row with the first rule
it fails (or none), writes passing rows to the clean location and failing rows, unchanged plus
the rule's name in ``failed_rule``, to the quarantine location. Writes overwrite, so a rerun
over the same input replaces earlier output instead of appending to it. Rules are plain
column expressions, evaluated inside the scan's code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverroute.session import materialize, output_folder
from coverroute.sources.tables import (GAME_INFO_SCHEMA, PLAY_BY_PLAY_SCHEMA, PLAY_KEY,
                                       PLAYER_TOTAL_POINTS_SCHEMA,
                                       SKILL_POSITION_PLAYERS_SCHEMA, apply_schema)

RULE = "failed_rule"


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose failure condition is true, else null. A condition
    that evaluates to null counts as passing, so write conditions that are never null."""
    expr = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def write_split(tagged: DataFrame, columns: list[str], clean_path: str, quarantine_path: str,
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Write passing rows (without the rule column) and failing rows (with it)."""
    clean = tagged.filter(F.col(RULE).isNull()).select(*columns)
    writer = clean.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(clean_path)
    tagged.filter(F.col(RULE).isNotNull()).select(*columns, RULE) \
        .write.mode("overwrite").parquet(quarantine_path)
    return tagged.sparkSession.read.parquet(clean_path).select(*columns)


def _null(*cols: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _week_outside(col: str = "Week", lo: int = 1, hi: int = 21) -> Column:
    return ~F.coalesce(F.col(col).between(lo, hi), F.lit(False))


def load_play_by_play(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Validate play rows (key and Season present, Week 1-21) and write the clean table
    partitioned by Season and Week. Nothing is trimmed, recased or deduplicated."""
    df = apply_schema(raw, PLAY_BY_PLAY_SCHEMA)
    tagged = df.withColumn(RULE, first_failed_rule([
        ("missing_key", _null("GameID", "EventID", "Season")),
        ("week_out_of_range", _week_outside()),
    ]))
    # one task per week writes its few files, however many tasks read
    return write_split(tagged.repartition("Season", "Week"), df.columns, clean_path, quarantine_path,
                       ["Season", "Week"])


def load_skill_position_players(raw: DataFrame, plays: DataFrame, clean_path: str,
                                quarantine_path: str) -> DataFrame:
    """Validate player rows: key present, the play exists, Target and Reception are 0, 1 or
    null. Only play keys are compared with the play table; the keys it lacks, few in a sound load,
    are written once and then looked up from the player rows where these lie."""
    df = apply_schema(raw, SKILL_POSITION_PLAYERS_SCHEMA)
    unknown = materialize(df.select(*PLAY_KEY).dropna().distinct().join(plays.select(*PLAY_KEY), PLAY_KEY, "left_anti"))
    flag_bad = lambda c: F.col(c).isNotNull() & ~F.col(c).isin(0, 1)
    tagged = df.join(unknown.withColumn("_unknown", F.lit(True)), PLAY_KEY, "left").withColumn(RULE, first_failed_rule([
        ("missing_key", _null("GameID", "EventID")),
        ("unknown_play", F.col("_unknown").isNotNull()),
        ("bad_flag", flag_bad("Target") | flag_bad("Reception")),
    ]))
    return write_split(tagged, df.columns, clean_path, quarantine_path)


def load_game_info(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Validate games (key, Season and Week present, Week 1-21, two different teams) and keep
    one row per GameID. Passing rows that share a GameID but differ fail as
    ``duplicate_key``; extra identical copies go to quarantine as ``repeated_row``."""
    df = apply_schema(raw, GAME_INFO_SCHEMA)
    cols = df.columns
    tagged = df.withColumn(RULE, first_failed_rule([
        ("missing_key", _null("GameID", "Season", "Week")),
        ("week_out_of_range", _week_outside()),
        ("same_teams", F.col("HomeTeam") == F.col("AwayTeam")),
    ]))
    passing = tagged.filter(F.col(RULE).isNull()).drop(RULE)
    versions = (passing.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
                .groupBy("GameID").agg(F.count(F.lit(1)).alias("_versions")))
    checked = passing.join(versions, ["GameID"], "inner")
    conflicting = checked.filter(F.col("_versions") > 1).select(*cols).withColumn(RULE, F.lit("duplicate_key"))
    single = checked.filter(F.col("_versions") == 1).select(*cols)
    clean = single.dropDuplicates(cols)
    extra = single.exceptAll(clean).withColumn(RULE, F.lit("repeated_row"))
    failing = tagged.filter(F.col(RULE).isNotNull()).unionByName(conflicting).unionByName(extra)
    clean.write.mode("overwrite").parquet(clean_path)
    failing.write.mode("overwrite").parquet(quarantine_path)
    return df.sparkSession.read.parquet(clean_path).select(*cols)


def load_player_total_points(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Validate points rows (key present), collapse exact repeats, and quarantine keys with
    two different rows as ``conflicting``."""
    df = apply_schema(raw, PLAYER_TOTAL_POINTS_SCHEMA)
    cols = df.columns
    keys = ["GameID", "PlayerId"]
    tagged = df.withColumn(RULE, first_failed_rule([("missing_key", _null(*keys))]))
    distinct_rows = tagged.filter(F.col(RULE).isNull()).drop(RULE).distinct()
    versions = distinct_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_versions"))
    checked = distinct_rows.join(versions, keys, "inner")
    clean = checked.filter(F.col("_versions") == 1).select(*cols)
    conflicting = checked.filter(F.col("_versions") > 1).select(*cols).withColumn(RULE, F.lit("conflicting"))
    failing = tagged.filter(F.col(RULE).isNotNull()).unionByName(conflicting)
    clean.write.mode("overwrite").parquet(clean_path)
    failing.write.mode("overwrite").parquet(quarantine_path)
    return df.sparkSession.read.parquet(clean_path).select(*cols)


# --- jobs of (spark, folder): read the folder's raw Parquet table, write under the shared
# checkpoint folder --------------------------------------------------------------------------

def _paths(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    root = output_folder(spark, name, folder)
    return f"{root}/clean", f"{root}/quarantine"


def _raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def load_play_by_play_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_play_by_play(_raw(spark, folder, "play_by_play"), *_paths(spark, "load_play_by_play", folder))


def load_skill_position_players_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_skill_position_players(_raw(spark, folder, "skill_position_players"),
                                       apply_schema(_raw(spark, folder, "play_by_play"), PLAY_BY_PLAY_SCHEMA),
                                       *_paths(spark, "load_skill_position_players", folder))


def load_game_info_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_game_info(_raw(spark, folder, "game_info"), *_paths(spark, "load_game_info", folder))


def load_player_total_points_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_player_total_points(_raw(spark, folder, "player_total_points"),
                                    *_paths(spark, "load_player_total_points", folder))
