"""Profiling jobs: what the landed transactions look like before cleaning,
and summary statistics after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs import sqlparts
from ledgerflow.jobs.workspace import fresh_prefix
from ledgerflow.operators import profiling
from ledgerflow.operators.cleaning import LANDED_COLUMNS, clean_transactions
from ledgerflow.plans.layers import layer_table, run_layers
from ledgerflow.sources import tables

_TEXT_COLUMNS = [c for c in LANDED_COLUMNS if c != "landed_at"]
_BLANK = "regexp_full_match({c}, '[ \\t]*')"
_PADDED = "regexp_matches({c}, '^[ \\t]|[ \\t]$')"

PROFILE_DUPLICATES_RAW_SQL = f"""
WITH ids AS (SELECT id, count(*) AS c FROM (SELECT {sqlparts.whole_number('transaction_id')} AS id FROM txn_raw)
             WHERE id IS NOT NULL GROUP BY id),
r AS (SELECT (SELECT count(*) FROM txn_raw) AS total_rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM txn_raw)) AS distinct_rows,
             (SELECT CAST(coalesce(sum(c), 0) AS BIGINT) FROM ids) AS id_rows,
             (SELECT count(*) FROM ids) AS distinct_ids,
             (SELECT count(*) FILTER (WHERE c > 1) FROM ids) AS repeated_ids)
SELECT total_rows, distinct_rows, total_rows - distinct_rows AS duplicate_rows, id_rows, distinct_ids,
       repeated_ids, id_rows - distinct_ids AS surplus_id_rows
FROM r"""

PROFILE_NULLS_RAW_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS null_count,
       {f"count(*) FILTER (WHERE {_BLANK.format(c=c)})" if c in _TEXT_COLUMNS else "CAST(0 AS BIGINT)"} AS blank_count,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {c} IS NULL) / count(*) END AS null_share
FROM txn_raw"""
    for c in LANDED_COLUMNS
)

PROFILE_TYPES_RAW_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, 'string' AS actual_type, '{t}' AS expected_type, count({c}) AS non_null,
       count(*) FILTER (WHERE {c} IS NOT NULL AND ({parse}) IS NULL) AS failed_cast
FROM txn_raw"""
    for c, t, parse in [
        ("transaction_id", "bigint", sqlparts.whole_number("transaction_id")),
        ("customer_id", "bigint", sqlparts.whole_number("customer_id")),
        ("transaction_date", "date", sqlparts.iso_date("transaction_date")),
        ("amount", "decimal(18,2)", sqlparts.amount("amount")),
    ]
)

PROFILE_STRINGS_RAW_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_PADDED.format(c=c)}) AS padded,
       count(*) FILTER (WHERE {_BLANK.format(c=c)}) AS blank, count(DISTINCT {c}) AS distinct_raw,
       count(DISTINCT CASE WHEN NOT {_BLANK.format(c=c)} THEN lower({sqlparts.strip(c)}) END) AS distinct_folded
FROM txn_raw"""
    for c in ("transaction_type", "channel", "currency")
)

PROFILE_NUMERIC_RAW_SQL = f"""
SELECT count(v) AS readable, min(v) AS min_amount, max(v) AS max_amount,
       count(*) FILTER (WHERE v < 0) AS negative, count(*) FILTER (WHERE v = 0) AS zero,
       count(*) FILTER (WHERE amount IS NOT NULL AND nf) AS non_finite_text,
       count(*) FILTER (WHERE amount IS NOT NULL AND v IS NULL AND NOT nf) AS unreadable
FROM (SELECT amount, {sqlparts.amount('amount')} AS v,
             coalesce(lower({sqlparts.strip('amount')}) IN ('nan', 'inf', 'infinity', '-infinity'), false) AS nf
      FROM txn_raw)"""

BRONZE_PROFILE_REPORT_SQL = f"""
WITH d AS ({PROFILE_DUPLICATES_RAW_SQL}), n AS ({PROFILE_NULLS_RAW_SQL}), t AS ({PROFILE_TYPES_RAW_SQL}),
s AS ({PROFILE_STRINGS_RAW_SQL}), a AS ({PROFILE_NUMERIC_RAW_SQL})
SELECT 'rows' AS question, '*' AS column_name, total_rows AS observed FROM d
UNION ALL SELECT 'duplicates', '*', duplicate_rows FROM d
UNION ALL SELECT 'null', column_name, null_count FROM n
UNION ALL SELECT 'blank', column_name, blank_count FROM n
UNION ALL SELECT 'failed_cast', column_name, failed_cast FROM t
UNION ALL SELECT 'padded', column_name, padded FROM s
UNION ALL SELECT 'extra_spellings', column_name, distinct_raw - distinct_folded FROM s
UNION ALL SELECT 'negative', 'amount', negative FROM a
UNION ALL SELECT 'zero', 'amount', zero FROM a
UNION ALL SELECT 'non_finite_text', 'amount', non_finite_text FROM a
UNION ALL SELECT 'unreadable', 'amount', unreadable FROM a"""


def _describe_sql(column: str, source: str) -> str:
    return f"""
SELECT '{column}' AS column_name, count({column}) AS count,
       CAST(sum({column}) AS DOUBLE) / nullif(count({column}), 0) AS mean,
       stddev_samp(CAST({column} AS DOUBLE)) AS stddev,
       CAST(min({column}) AS DOUBLE) AS min_value, CAST(max({column}) AS DOUBLE) AS max_value
FROM {source}"""


PROFILE_DESCRIBE_SILVER_SQL = sqlparts.with_silver(
    _describe_sql("amount", "silver") + " UNION ALL " + _describe_sql("total_amount", "customer_orders")
)


def profile_duplicates_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate rows and repeated transaction ids (read as whole numbers) as landed."""
    return profiling.profile_duplicates(tables.txn_raw(spark, data_dir))


def profile_nulls_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and blank values per landed column."""
    return profiling.profile_nulls(tables.txn_raw(spark, data_dir))


def profile_types_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored against intended type per landed column, with values that would not convert."""
    return profiling.profile_types(tables.txn_raw(spark, data_dir))


def profile_strings_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padding, blanks and case variants in the landed categorical columns."""
    return profiling.profile_strings(tables.txn_raw(spark, data_dir))


def profile_numeric_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and invalid-value counts of the landed amounts."""
    return profiling.profile_numeric(tables.txn_raw(spark, data_dir))


def bronze_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze and silver; return the profile of bronze that was saved
    before silver was written."""
    prefix = fresh_prefix(spark, "profile")
    run_layers(spark, tables.txn_raw(spark, data_dir), prefix, stages=("bronze", "silver"))
    return spark.table(layer_table(prefix, "silver") + "_profile")


def profile_describe_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of cleaned amounts and of order values."""
    silver = clean_transactions(tables.txn_raw(spark, data_dir))
    orders = tables.customer_orders(spark, data_dir)
    return profiling.describe_column(silver, "amount").unionByName(
        profiling.describe_column(orders, "total_amount")
    )


def profile_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values (within 5%) and exact nulls per landed column."""
    return profiling.profile_cardinality(tables.txn_raw(spark, data_dir))


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of cleaned amounts per type."""
    return profiling.amount_quantiles(clean_transactions(tables.txn_raw(spark, data_dir)))
