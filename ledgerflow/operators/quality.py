"""Data-quality checks as report rows ``(check, observed, passed)``.

Every check is an aggregate that runs on the executors and returns one small
row; nothing but the report reaches the driver. Several checks over the same
inputs can be unioned into one report and enforced at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType(), False),
        T.StructField("observed", T.LongType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)


class CheckFailed(AssertionError):
    """Raised by ``enforce`` when a report holds a failed check."""


def _row(one_row: DataFrame, check: str, observed: Column, passed: Column) -> DataFrame:
    return one_row.select(
        F.lit(check).alias("check"),
        observed.cast("bigint").alias("observed"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def literal_report(spark: SparkSession, rows: Iterable[tuple[str, int, bool]]) -> DataFrame:
    """A report from values already known on the driver (schema checks)."""
    return spark.createDataFrame([tuple(r) for r in rows], REPORT_SCHEMA)


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    """One report from several, row for row."""
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def count_rows(*frames: DataFrame) -> DataFrame:
    """Row counts of several inputs in one job: a single aggregate over the
    union of their (column-free) scans. Columns ``n0, n1, ...``."""
    tagged = [f.select(F.lit(i).alias("__side")) for i, f in enumerate(frames)]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    return union.agg(*[F.count_if(F.col("__side") == i).alias(f"n{i}") for i in range(len(frames))])


def merge_one_rows(frames: Sequence[DataFrame]) -> DataFrame:
    """Combine one-row aggregates into a single row without a join: union the
    rows (missing columns null) and take each column's only value."""
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f, allowMissingColumns=True)
    cols: list[str] = []
    for f in frames:
        cols.extend(c for c in f.columns if c not in cols)
    return union.agg(*[F.max(c).alias(c) for c in cols])


def not_empty(df: DataFrame, check: str = "not_empty") -> DataFrame:
    """Passes when ``df`` has at least one row; observed is its row count."""
    one = df.agg(F.count(F.lit(1)).alias("n"))
    return _row(one, check, F.col("n"), F.col("n") > 0)


def table_not_empty(spark: SparkSession, name: str, check: str) -> DataFrame:
    """``not_empty`` for a catalog table; a missing table fails with 0."""
    if not spark.catalog.tableExists(name):
        return literal_report(spark, [(check, 0, False)])
    return not_empty(spark.table(name), check)


def columns_exact(df: DataFrame, expected: Sequence[str], check: str = "columns_exact") -> DataFrame:
    """Column names equal ``expected`` in order (case-sensitive); observed is
    the column count. Reads no data."""
    return literal_report(df.sparkSession, [(check, len(df.columns), list(df.columns) == list(expected))])


def columns_required(df: DataFrame, required: Sequence[str], check: str = "columns_required") -> DataFrame:
    """Every required name is present, in any order; observed is how many are missing."""
    missing = sum(1 for c in required if c not in df.columns)
    return literal_report(df.sparkSession, [(check, missing, missing == 0)])


def column_count(df: DataFrame, n: int, check: str = "column_count") -> DataFrame:
    """The table has exactly ``n`` columns; observed is its column count."""
    return literal_report(df.sparkSession, [(check, len(df.columns), len(df.columns) == n)])


def row_count_vs(out: DataFrame, source: DataFrame, check: str, relation: str) -> DataFrame:
    """Reconcile ``out``'s row count (observed) with ``source``'s:
    ``relation`` is '<', '<=', '>=', '>' or '=='."""
    ops = {
        "<": lambda a, b: a < b,
        "<=": lambda a, b: a <= b,
        ">=": lambda a, b: a >= b,
        ">": lambda a, b: a > b,
        "==": lambda a, b: a == b,
    }
    n = count_rows(out, source)
    return _row(n, check, F.col("n0"), ops[relation](F.col("n0"), F.col("n1")))


def no_violations(df: DataFrame, violation: Column, check: str, null_violates: bool = True) -> DataFrame:
    """No row satisfies ``violation``; a null verdict counts as a violation
    unless ``null_violates`` is false. Observed is the violating rows."""
    bad = F.coalesce(violation, F.lit(null_violates))
    one = df.agg(F.count_if(bad).alias("bad"))
    return _row(one, check, F.col("bad"), F.col("bad") == 0)


def min_above(df: DataFrame, column: str, bound: int | float, check: str) -> DataFrame:
    """Every value of ``column`` is above ``bound`` and the table is not empty.
    Observed: rows at or below the bound, or null."""
    c = F.col(column)
    one = df.agg(
        F.count_if(c.isNull() | (c <= bound)).alias("bad"),
        F.count(F.lit(1)).alias("n"),
    )
    return _row(one, check, F.col("bad"), (F.col("bad") == 0) & (F.col("n") > 0))


def accepted_values(df: DataFrame, column: str, allowed: Sequence[str], check: str) -> DataFrame:
    """Values are exactly one of ``allowed`` (case matters); null violates."""
    c = F.col(column)
    return no_violations(df, c.isNull() | ~c.isin(list(allowed)), check)


def recomputed(df: DataFrame, stored: Column, formula: Column, check: str, scale: int = 2) -> DataFrame:
    """The stored value equals its formula after both are rounded half-up to
    ``scale`` places; null equals only null."""
    same = F.round(stored, scale).eqNullSafe(F.round(formula, scale))
    return no_violations(df, ~same, check)


def tables_equal(a: DataFrame, b: DataFrame, check: str = "tables_equal") -> DataFrame:
    """``a`` and ``b`` hold the same rows as multisets, with the same column
    names and types in the same order. Observed: rows present more often on
    one side, summed over both directions.

    One aggregate over the tagged union of both sides (map-side combined, so
    many copies of one row cost one row per map task), never a collect.
    """
    same_schema = [(f.name, f.dataType) for f in a.schema.fields] == [(f.name, f.dataType) for f in b.schema.fields]
    if not same_schema:
        missing = count_rows(a, b).select((F.col("n0") + F.col("n1")).alias("d"))
        return _row(missing, check, F.col("d"), F.lit(False))
    cols = a.columns
    side = "__tables_equal_side"
    both = a.withColumn(side, F.lit(1)).unionByName(b.withColumn(side, F.lit(-1)))
    diff = both.groupBy(*cols).agg(F.sum(side).alias("d")).agg(F.sum(F.abs("d")).alias("d"))
    return _row(diff, check, F.coalesce(F.col("d"), F.lit(0)), F.coalesce(F.col("d"), F.lit(0)) == 0)


def unmatched_keys(df: DataFrame, key: str, ref: DataFrame, ref_key: str, check: str) -> DataFrame:
    """Rows of ``df`` with a non-null ``key`` that equals no ``ref_key``.

    The keys of ``ref`` are deduplicated first (a partial aggregate), and the
    anti join lets adaptive execution split a hot key on the ``df`` side.
    """
    keys = ref.select(F.col(ref_key).alias("__ref")).filter(F.col("__ref").isNotNull()).distinct()
    orphans = df.filter(F.col(key).isNotNull()).join(keys, F.col(key) == F.col("__ref"), "left_anti")
    return no_violations(orphans, F.lit(True), check)


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``CheckFailed`` naming every failed check; return the report.

    The report is one small row per check, so collecting it is bounded.
    """
    rows = report.collect()
    failed = [f"{r['check']} (observed {r['observed']})" for r in rows if not r["passed"]]
    if failed:
        raise CheckFailed("failed checks: " + ", ".join(failed))
    return report
