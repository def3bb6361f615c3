"""CSV charting exports: read by header name under a declared schema, and write them.

The exports quote fields with double quotes and double any quote inside a field; a SQL null is
written as ``NA``. The text ``NULL`` is data and stays text. Every column is read as text
first and then cast by name, so the column order of the files does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from coverroute.sources.tables import SCHEMAS, apply_schema

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "NA",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: Quoted fields may hold line breaks; each file is then read by one task.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true"}


def read_charting_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV files of one charting table under ``path`` with its declared schema,
    matching columns by their header names."""
    raw = spark.read.options(**READ_OPTIONS, inferSchema="false", mode="FAILFAST").csv(path)
    return apply_schema(raw, SCHEMAS[table])


def write_charting_csv(df: DataFrame, path: str, files: int | None = None,
                       reverse_columns: bool = False, rows_per_file: int = 0) -> None:
    """Write a table as CSV the way the feed exports it: header, every field quoted, inner
    quotes doubled, nulls as ``NA``. ``files`` deals the rows anew to that many files;
    ``rows_per_file`` begins a new file after so many rows and moves none."""
    cols = list(reversed(df.columns)) if reverse_columns else df.columns
    out = df.select(*[df[c].cast(T.StringType()).alias(c) for c in cols])
    if files:
        out = out.repartition(files)
    out.write.mode("overwrite").options(**CSV_OPTIONS, quoteAll="true", maxRecordsPerFile=rows_per_file).csv(path)
