"""Declared schemas of the four charting tables and a reader that applies them by name.

The feed delivers one Parquet (or CSV) data set per table. Columns are always matched by name,
never by position, and cast to the declared type, so a file with reordered or extra columns
reads the same way. The text ``"NULL"`` is an ordinary string and is never turned into a SQL
null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _I, _S, _D, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PLAY_BY_PLAY_SCHEMA = _schema(
    ("GameID", _L), ("EventID", _L), ("Season", _I), ("Week", _I),
    ("OffensiveTeam", _S), ("DefensiveTeam", _S),
    ("OffTeamScoreBefore", _L), ("DefTeamScoreBefore", _L),
    ("Down", _L), ("ToGo", _L), ("SideOfField", _S), ("StartYard", _L),
    ("EventType", _S), ("FirstDown", _S), ("Touchdown", _S), ("Safety", _S), ("Turnover", _S),
    ("Attempt", _S), ("Completion", _S), ("Spike", _S), ("ThrowAway", _S), ("ThrowDepth", _S),
    ("Shotgun", _S), ("DropType", _S), ("CoverageScheme", _S),
    ("PressureOnPlay", _S), ("SackOnPlay", _S), ("PassBreakupOnPlay", _S),
    ("InterceptionOnPlay", _S), ("FumbleByPasser", _S), ("FumbleByRusher", _S),
    ("FumbleByReceiver", _S), ("OffensiveYardage", _L), ("EPA", _D), ("PlayDesc", _S),
    ("ChartedAt", _TS),
)

SKILL_POSITION_PLAYERS_SCHEMA = _schema(
    ("GameID", _L), ("EventID", _L), ("PlayerId", _L), ("Name", _S),
    ("RosterPosition", _S), ("OnFieldPosition", _S), ("SideOfCenter", _S),
    ("Order_OutsideToInside", _S), ("Route", _S), ("IsBlocking", _I), ("Target", _I),
    ("Reception", _I), ("FastMotion", _I),
)

GAME_INFO_SCHEMA = _schema(
    ("GameID", _L), ("Season", _I), ("Week", _I), ("GameDate", _TS),
    ("HomeTeam", _S), ("AwayTeam", _S), ("HomeScore", _I), ("AwayScore", _I),
    ("StadiumName", _S), ("Surface", _S), ("Temperature", _D), ("WeatherDesc", _S),
    ("TotalLine", _D), ("HomeSpread", _D),
)

PLAYER_TOTAL_POINTS_SCHEMA = _schema(
    ("GameID", _L), ("PlayerId", _L), ("Name", _S), ("TotalPoints", _D),
    ("ReceivingPoints", _D), ("RushingPoints", _D), ("BlockingPoints", _D),
)

SCHEMAS: dict[str, T.StructType] = {
    "play_by_play": PLAY_BY_PLAY_SCHEMA,
    "skill_position_players": SKILL_POSITION_PLAYERS_SCHEMA,
    "game_info": GAME_INFO_SCHEMA,
    "player_total_points": PLAYER_TOTAL_POINTS_SCHEMA,
}

PLAY_KEY = ["GameID", "EventID"]

# The feed's placeholder id for a player it could not identify.
PLACEHOLDER_PLAYER_ID = 4000000000


def apply_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, cast to the declared types, in declared order.

    A declared column missing from the input is an error; extra input columns are ignored.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one charting table (``<folder>/<name>.parquet``) under its declared schema."""
    return apply_schema(spark.read.parquet(table_path(folder, name)), SCHEMAS[name])


def read_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All four charting tables of a data set folder, keyed by table name."""
    return {name: read_table(spark, folder, name) for name in SCHEMAS}
