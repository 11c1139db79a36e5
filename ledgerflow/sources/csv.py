"""Landed CSV files: writing them (for hand-offs) and reading them back.

Landed text must survive unchanged, so white space is never trimmed and
quotes are escaped by doubling (RFC 4180), which keeps commas, quotes and
line breaks inside values intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.operators.cleaning import LANDED_COLUMNS

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


#: Rows in one file. A value may hold line breaks, so a file can't be split and is read by one task.
ROWS_PER_FILE = 500_000


def landed_text_schema(landed_at_type: T.DataType = T.TimestampNTZType()) -> T.StructType:
    """Every landed transaction column as text, except the landing timestamp."""
    return T.StructType(
        [T.StructField(c, landed_at_type if c == "landed_at" else T.StringType(), True) for c in LANDED_COLUMNS]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files of at most ``ROWS_PER_FILE`` rows with a header,
    values kept exactly."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_landed_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read landed CSV with a header and a given schema (default: every
    column text, ``landed_at`` a timestamp). One scan, no inference, and
    values come back exactly as written."""
    return spark.read.options(**CSV_OPTIONS).schema(schema or landed_text_schema()).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header and column types inferred from the values.
    Inference reads the files an extra time and may turn ids such as '007'
    into numbers; prefer ``read_landed_csv`` for landing."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)
