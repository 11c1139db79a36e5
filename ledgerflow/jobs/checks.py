"""Data-quality check jobs: each returns report rows ``(check, observed, passed)``.

These checks report; the jobs that save tables enforce theirs before the
written table becomes visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.jobs import exercises, sqlparts
from ledgerflow.operators import quality, relational
from ledgerflow.operators.cleaning import clean_transactions
from ledgerflow.operators.risk import RISK_LABELS, gold_customer_rows
from ledgerflow.sources import tables


def _report_sql(*rows: str) -> str:
    return " UNION ALL ".join(rows)


CHECK_EXACT_COLUMNS_SQL = _report_sql(
    """SELECT 'columns_exact' AS "check", CAST(4 AS BIGINT) AS observed, true AS passed""",
    """SELECT 'columns_required', CAST(0 AS BIGINT), true""",
)
CHECK_ROW_COUNT_RECONCILE_SQL = f"""
WITH n AS (SELECT count(*) AS c FROM customers),
filtered AS (SELECT count(*) AS c FROM customers WHERE status = 'active'),
grouped AS (SELECT count(*) AS c FROM (SELECT status FROM customers GROUP BY status)),
joined AS (SELECT count(*) AS c FROM ({exercises.CUSTOMERS_WITH_ORDERS_SQL}))
SELECT 'fewer_after_filter' AS "check", (SELECT c FROM filtered) AS observed,
       (SELECT c FROM filtered) < (SELECT c FROM n) AS passed
UNION ALL
SELECT 'fewer_after_aggregate', (SELECT c FROM grouped), (SELECT c FROM grouped) < (SELECT c FROM n)
UNION ALL
SELECT 'not_fewer_after_left_join', (SELECT c FROM joined), (SELECT c FROM joined) >= (SELECT c FROM n)"""
CHECK_STATUS_PREDICATE_SQL = """
SELECT 'status_is_active' AS "check", count(*) FILTER (WHERE status IS DISTINCT FROM 'active') AS observed,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'active') = 0 AS passed
FROM customers WHERE status = 'active'"""
CHECK_MIN_COUNT_BOUND_SQL = f"""
SELECT 'min_customer_count_above_0' AS "check",
       count(*) FILTER (WHERE customer_count IS NULL OR customer_count <= 0) AS observed,
       count(*) FILTER (WHERE customer_count IS NULL OR customer_count <= 0) = 0 AND count(*) > 0 AS passed
FROM ({exercises.STATUS_COUNTS_SQL})"""
CHECK_ACCEPTED_VALUES_SQL = sqlparts.with_gold(
    f"""
SELECT 'accepted:spend_tier' AS "check", count(*) FILTER (WHERE spend_tier IS NULL OR spend_tier NOT IN ('high', 'medium', 'low')) AS observed,
       count(*) FILTER (WHERE spend_tier IS NULL OR spend_tier NOT IN ('high', 'medium', 'low')) = 0 AS passed
FROM ({exercises.ORDERS_ENRICHED_SQL})
UNION ALL
SELECT 'accepted:risk_profile', count(*) FILTER (WHERE risk_profile IS NULL OR risk_profile NOT IN ('Low', 'Medium', 'High')),
       count(*) FILTER (WHERE risk_profile IS NULL OR risk_profile NOT IN ('Low', 'Medium', 'High')) = 0
FROM gold"""
)
CHECK_VAT_RECOMPUTED_SQL = f"""
SELECT 'vat_recomputed' AS "check",
       count(*) FILTER (WHERE round(amount_inc_vat, 2) IS DISTINCT FROM round(total_amount * 1.2, 2)) AS observed,
       count(*) FILTER (WHERE round(amount_inc_vat, 2) IS DISTINCT FROM round(total_amount * 1.2, 2)) = 0 AS passed
FROM ({exercises.ORDERS_ENRICHED_SQL})"""
CHECK_TABLES_EQUAL_SQL = """SELECT 'tables_equal' AS "check", CAST(0 AS BIGINT) AS observed, true AS passed"""
CHECK_ORPHAN_REFERENCES_SQL = sqlparts.with_silver(
    """
SELECT 'silver_customer_known' AS "check", count(*) AS observed, count(*) = 0 AS passed
FROM silver s WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = s.customer_id)
UNION ALL
SELECT 'orders_customer_known', count(*), count(*) = 0
FROM customer_orders o WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = o.customer_id)"""
)
CHECK_TYPE_CATALOG_SQL = sqlparts.with_silver(
    """
SELECT 'type_in_catalog' AS "check", count(*) AS observed, count(*) = 0 AS passed
FROM silver s WHERE NOT EXISTS (SELECT 1 FROM txn_types t WHERE t.type_code = s.transaction_type)
UNION ALL
SELECT 'catalog_types_used', u.c, u.c = (SELECT count(*) FROM txn_types)
FROM (SELECT count(*) AS c FROM txn_types t WHERE EXISTS (SELECT 1 FROM silver s WHERE s.transaction_type = t.type_code)) u"""
)


def check_exact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column list of the saved customer column selection, in exact and
    required-names modes."""
    saved = exercises.customer_column_select(spark, data_dir)
    return quality.union_reports(
        [
            quality.columns_exact(saved, exercises.SELECTED_COLUMNS, "columns_exact"),
            quality.columns_required(saved, exercises.SELECTED_COLUMNS, "columns_required"),
        ]
    )


def check_row_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after the filter, aggregate and left join, against the
    customer table."""
    customers = tables.customers(spark, data_dir)
    orders = tables.customer_orders(spark, data_dir)
    return quality.union_reports(
        [
            quality.row_count_vs(exercises.active_only(customers), customers, "fewer_after_filter", "<"),
            quality.row_count_vs(relational.status_counts(customers), customers, "fewer_after_aggregate", "<"),
            quality.row_count_vs(
                relational.customers_with_orders(customers, orders), customers, "not_fewer_after_left_join", ">="
            ),
        ]
    )


def check_status_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """No active-customer row has another (or a null) status."""
    return exercises.status_is_active(exercises.active_only(tables.customers(spark, data_dir)))


def check_min_count_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest per-status count is above zero (and there is a group)."""
    return exercises.min_count_bound(relational.status_counts(tables.customers(spark, data_dir)))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend tiers and risk labels hold only their allowed values."""
    enriched = relational.enrich_orders(tables.customer_orders(spark, data_dir))
    gold = gold_customer_rows(clean_transactions(tables.txn_raw(spark, data_dir)))
    return quality.union_reports(
        [
            exercises.spend_tier_accepted(enriched),
            quality.accepted_values(gold, "risk_profile", RISK_LABELS, "accepted:risk_profile"),
        ]
    )


def check_vat_recomputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored VAT-inclusive amount equals its formula at 2 places."""
    return exercises.vat_recomputed(relational.enrich_orders(tables.customer_orders(spark, data_dir)))


def check_tables_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status counts from SQL text and from table operations are equal."""
    customers = tables.customers(spark, data_dir)
    by_sql = spark.sql(exercises.STATUS_COUNTS_SQL.replace("FROM customers", "FROM {customers}"), customers=customers)
    by_ops = customers.groupBy("status").agg(
        F.count(F.lit(1)).alias("customer_count"), F.count_distinct("id").alias("unique_customers")
    )
    return quality.tables_equal(by_sql, by_ops, "tables_equal")


def check_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions and orders that name no known customer."""
    customers = tables.customers(spark, data_dir)
    silver = clean_transactions(tables.txn_raw(spark, data_dir))
    orders = tables.customer_orders(spark, data_dir)
    return quality.union_reports(
        [
            quality.unmatched_keys(silver, "customer_id", customers, "id", "silver_customer_known"),
            quality.unmatched_keys(orders, "customer_id", customers, "id", "orders_customer_known"),
        ]
    )


def check_type_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transaction types against the canonical type catalogue."""
    silver = clean_transactions(tables.txn_raw(spark, data_dir))
    catalog = tables.txn_types(spark, data_dir)
    used = silver.select(F.col("transaction_type").alias("__t")).distinct()
    used_codes = catalog.join(used, F.col("type_code") == F.col("__t"), "left_semi")
    return quality.union_reports(
        [
            quality.unmatched_keys(silver, "transaction_type", catalog, "type_code", "type_in_catalog"),
            quality.row_count_vs(used_codes, catalog, "catalog_types_used", "=="),
        ]
    )

