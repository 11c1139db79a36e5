"""Appending newly landed files to bronze, each file exactly once.

A file is the set of landed rows sharing a ``source_file`` name. Bronze is
partitioned by that name, and a file is written by overwriting its own
partition, so writing a file twice leaves one copy. A load log records the
files whose write finished; a run loads every landed file not in the log,
so a run stopped midway is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.layers import with_audit
from ledgerflow.session import session_conf
from ledgerflow.sources.catalog import append_by_name, table_exists

FILE_KEY = "source_file"


def load_log_name(bronze: str) -> str:
    """The table recording which files a bronze table has loaded."""
    return f"{bronze}_load_log"


def loaded_files(spark: SparkSession, bronze: str) -> DataFrame:
    """Names of the files already loaded into ``bronze``."""
    log = load_log_name(bronze)
    if not table_exists(spark, log):
        return spark.createDataFrame([], f"{FILE_KEY} string")
    return spark.table(log).select(FILE_KEY)


def load_new_files(landed: DataFrame, bronze: str, ingested_at: dt.datetime | None = None) -> int:
    """Append every landed file not yet loaded into partitioned bronze and
    return how many files were loaded (0 when nothing new landed)."""
    spark = landed.sparkSession
    new = landed.select(FILE_KEY).distinct().join(loaded_files(spark, bronze), FILE_KEY, "left_anti")
    names = [r[FILE_KEY] for r in new.collect()]
    if not names:
        return 0
    # Named outright, the new files are a filter that the scan can use.
    rows = with_audit(landed.filter(F.col(FILE_KEY).isin(names)), ingested_at)
    # Written per task without a shuffle: a file holding a large share of the
    # rows is spread over many tasks instead of landing in one.
    columns = [c for c in rows.columns if c != FILE_KEY] + [FILE_KEY]
    rows = rows.select(*columns)
    if not table_exists(spark, bronze):
        rows.limit(0).write.format("parquet").partitionBy(FILE_KEY).saveAsTable(bronze)
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rows.write.mode("overwrite").insertInto(bronze)
    when = ingested_at or dt.datetime.now(dt.timezone.utc)
    loaded = spark.createDataFrame([(name, when) for name in names], f"{FILE_KEY} string, loaded_at timestamp")
    append_by_name(loaded, load_log_name(bronze))
    return len(names)
