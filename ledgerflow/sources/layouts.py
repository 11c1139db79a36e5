"""Landing CSV files whose columns changed over time into one table.

Every file says in its header which columns it has, and in which order. Files
with equal headers are read together, and each value goes to the column that
its own header names. There are few different headers, however many files.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.catalog import table_exists
from ledgerflow.sources.csv import CSV_OPTIONS

#: Partition column: whether a record doesn't have as many fields as its header. ``RECORD`` holds its text then.
SET_ASIDE, RECORD = "_set_aside", "_record"


def column_names(header: str) -> list[str]:
    """The columns that a header line names, in lower case and without outer
    white space. A blank or repeated name is an error: values of such a column
    have no place to go."""
    names = [name.strip().lower() for name in next(csv.reader([header.removeprefix("\ufeff")], skipinitialspace=True))]
    if "" in names or len(set(names)) < len(names):
        raise ValueError(f"CSV header with blank or repeated names: {header!r}")
    return names


def file_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files under ``path`` by their header line, the first that isn't
    blank. This reads the files once as plain lines. Files without one are left out."""
    # Lines of one part of a file are numbered in order.
    lines = spark.read.text(path).select(
        "value",
        F.monotonically_increasing_id().alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
    )
    first = lines.where("start = 0 and trim(value) <> ''").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    return {r["header"]: sorted(r["files"]) for r in first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()}


def read_layouts(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files under ``path``, as text.

    The columns are all those named in any file, null where a record's file
    lacks them, and ``RECORD`` and ``SET_ASIDE``. A record with too few or too
    many fields has only these two. Header names can't hold line breaks; values can.
    """
    found: DataFrame | None = None
    for header, files in sorted(file_headers(spark, path).items()):
        names = column_names(header)
        schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in [*names, RECORD])
        options = CSV_OPTIONS | {"columnNameOfCorruptRecord": RECORD, "columnPruning": "false"}
        rows = spark.read.options(**options).schema(schema).csv(files)
        sound = F.col(RECORD).isNull()
        rows = rows.select(*[F.when(sound, F.col(f"`{name.replace('`', '``')}`")).alias(name) for name in names], RECORD, (~sound).alias(SET_ASIDE))
        found = found.unionByName(rows, allowMissingColumns=True) if found else rows
    if found is None:
        raise ValueError(f"no CSV file with a header under {path}")
    return found


def land_layouts(spark: SparkSession, path: str, table: str, types: Mapping[str, str] | None = None) -> DataFrame:
    """Add the CSV files under ``path`` to ``table``, and return all sound rows.

    Columns that the table lacks are added to it and are null in earlier rows.
    ``types`` gives the type of columns that aren't text; values that don't
    fit are null. Records that were set aside are in the table's ``SET_ASIDE``
    partition, see ``set_aside``.
    """
    rows = read_layouts(spark, path)
    for name, kind in (types or {}).items():
        if name in rows.columns:
            rows = rows.withColumn(name, F.col(name).try_cast(kind))
    if table_exists(spark, table):
        stored = spark.table(table).columns
        new = [f for f in rows.schema if f.name not in stored]
        if new:
            added = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in new)
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({added})")
        kinds = {f.name: f.dataType for f in spark.table(table).schema}
        rows = rows.withColumns({name: F.lit(None).cast(kinds[name]) for name in stored if name not in rows.columns})
    rows.write.format("parquet").partitionBy(SET_ASIDE).mode("append").saveAsTable(table)
    return spark.table(table).where(~F.col(SET_ASIDE)).drop(SET_ASIDE, RECORD)


def set_aside(spark: SparkSession, table: str) -> DataFrame:
    """The text of the records that didn't fit their file's header."""
    return spark.table(table).where(SET_ASIDE).select(RECORD)
