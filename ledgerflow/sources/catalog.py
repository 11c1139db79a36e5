"""Writing catalog tables: replace, append, create-as-select.

Plain Parquet tables have no transaction log, and Spark's overwriting
``saveAsTable`` deletes the old files before the new query runs, so a failed
rewrite would lose the table. ``replace_table`` therefore writes a staging
table, checks it, and only then points the table at the new files; a failed
write or check leaves the previous table readable and whole.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import run_token

# Formats whose overwrite is already atomic; checked rows are copied over the
# table in place, which keeps its history.
TRANSACTIONAL_FORMATS = ("delta", "iceberg")
# Property of a staged table: the folder of the version it replaces.
REPLACES = "ledgerflow.replaces"


def split_name(name: str) -> tuple[str, str]:
    """``[catalog.]schema.table`` to ``(schema, table)``."""
    parts = name.split(".")
    if len(parts) < 2:
        raise ValueError(f"table name {name!r} needs a schema")
    return parts[-2], parts[-1]


def ensure_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create ``schema`` if it does not exist, optionally at ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`{where}")


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the catalog knows ``name``."""
    return spark.catalog.tableExists(name)


def _quoted(schema: str, table: str) -> str:
    return f"`{schema}`.`{table}`"


def stage_table(
    df: DataFrame, name: str, fmt: str = "parquet", check: Callable[[DataFrame], None] | None = None
) -> str:
    """Write ``df`` to a new table beside ``name`` and return the new table's
    name. ``check`` runs on the written rows and raises to abort; the new
    table is then dropped."""
    schema, table = split_name(name)
    staging = f"{schema}.{table}__staging_{run_token()}"
    df.write.format(fmt).mode("errorifexists").saveAsTable(staging)
    try:
        if check is not None:
            check(df.sparkSession.table(staging))
    except Exception:
        drop_table(df.sparkSession, staging)
        raise
    return staging


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(*split_name(name))}")


def drop_leftovers(spark: SparkSession, name: str) -> None:
    """Drop the staged and retired versions of a table that a killed process
    left behind. Nothing else may be writing the table."""
    schema, table = split_name(name)
    for found in spark.sql(f"SHOW TABLES IN `{schema}` LIKE '{table}__*'").collect():
        if found["tableName"].startswith((f"{table}__staging_", f"{table}__retired_")) and not found["isTemporary"]:
            left = f"{schema}.{found['tableName']}"
            if table_exists(spark, name) and _location(spark, left) == _location(spark, name):
                # Stopped in the middle of a switch: the rows are in use, and what goes is the version they replaced.
                _point(spark, left, spark.sql(f"SHOW TBLPROPERTIES {_quoted(*split_name(left))} ('{REPLACES}')").first()["value"])
            drop_table(spark, left)


def _location(spark: SparkSession, name: str) -> str:
    """The folder that holds a table's rows."""
    return _details(spark, name)["Location"]


def _details(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {_quoted(*split_name(name))}").collect()}


def _shape(spark: SparkSession, name: str) -> list:
    """What two tables must share to be able to swap their files."""
    columns = [(c.name, c.dataType, c.isPartition, c.isBucket) for c in spark.catalog.listColumns(_quoted(*split_name(name)))]
    return [*columns, *map(_details(spark, name).get, ("Provider", "Type", "Num Buckets"))]


def _point(spark: SparkSession, name: str, location: str) -> None:
    """Let a table read its rows from ``location``: one change in the catalog."""
    spark.sql(f"ALTER TABLE {_quoted(*split_name(name))} SET LOCATION '{location}'")


def publish(spark: SparkSession, staged: Mapping[str, str], fmt: str = "parquet") -> None:
    """Put staged tables (values) in place of the tables they are meant for
    (keys), all of them or none: if one can't be put in place, the others are
    put back, and the previous tables stay.

    A table is switched to its new files by one change in the catalog. A process
    killed at any point leaves each table whole, with its old or its new rows;
    ``drop_leftovers`` then removes the other version. Only a table whose columns
    or format change is replaced by renaming, in two steps.
    """
    if fmt in TRANSACTIONAL_FORMATS:
        for name, staging in staged.items():
            spark.table(staging).write.format(fmt).mode("overwrite").saveAsTable(_quoted(*split_name(name)))
            drop_table(spark, staging)
        return
    undo: list[tuple[Callable[[SparkSession, str, str], None], str, str]] = []
    old_versions = []
    try:
        for name, staging in staged.items():
            if table_exists(spark, name) and _shape(spark, name) == _shape(spark, staging):
                old, new = _location(spark, name), _location(spark, staging)
                spark.sql(f"ALTER TABLE {_quoted(*split_name(staging))} SET TBLPROPERTIES ('{REPLACES}' = '{old}')")
                undo += [(_point, staging, new), (_point, name, old)]
                _point(spark, name, new)
                _point(spark, staging, old)
                old_versions.append(staging)
                continue
            if table_exists(spark, name):
                old_versions.append(f"{name}__retired_{run_token()}")
                _rename(spark, name, old_versions[-1])
                undo.append((_rename, old_versions[-1], name))
            _rename(spark, staging, name)
            undo.append((_rename, name, staging))
    except Exception:
        for step, table, back in reversed(undo):
            step(spark, table, back)
        for staging in staged.values():
            drop_table(spark, staging)
        raise
    for name in old_versions:
        drop_table(spark, name)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {_quoted(*split_name(old))} RENAME TO {_quoted(*split_name(new))}")


def replace_table(
    df: DataFrame,
    name: str,
    fmt: str = "parquet",
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Replace table ``name`` with the rows of ``df`` as a whole, once they are
    written and have passed ``check``. Returns the table read back."""
    spark = df.sparkSession
    publish(spark, {name: stage_table(df, name, fmt, check)}, fmt)
    return spark.table(name)


def append_by_name(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Append rows to ``name`` matching columns by name, not position; creates
    the table on the first append. Returns the table read back."""
    spark = df.sparkSession
    schema, table = split_name(name)
    target = _quoted(schema, table)
    if table_exists(spark, f"{schema}.{table}"):
        columns = spark.table(target).columns
        missing = set(columns) ^ set(df.columns)
        if missing:
            raise ValueError(f"append to {name}: columns differ: {sorted(missing)}")
        df.select(*columns).write.format(fmt).mode("append").saveAsTable(target)
    else:
        df.write.format(fmt).mode("errorifexists").saveAsTable(target)
    return spark.table(target)


def create_table_as(spark: SparkSession, name: str, query: str, fmt: str = "parquet") -> DataFrame:
    """``CREATE TABLE name AS query``: fails, leaving the existing table
    untouched, if ``name`` already exists."""
    schema, table = split_name(name)
    spark.sql(f"CREATE TABLE {_quoted(schema, table)} USING {fmt} AS {query}")
    return spark.table(_quoted(schema, table))
