"""Relational exercises over the customer master and orders: load, filter,
select, aggregate, join and derive; each saves its result as a table, checks
it, and returns the table read back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.money import with_vat
from ledgerflow.jobs.sqlparts import half_up_mean
from ledgerflow.jobs.workspace import fresh_schema
from ledgerflow.operators import quality, relational
from ledgerflow.session import run_token
from ledgerflow.sources import tables
from ledgerflow.sources.catalog import append_by_name, create_table_as, replace_table

ACTIVE = "active"
SELECTED_COLUMNS = ["id", "customer_name", "status", "created_date"]
JOINED_COLUMNS = ["id", "name", "order_id", "order_date", "total_amount"]
SPEND_TIERS = ["high", "medium", "low"]
# First half of the orders, by order date, for the two-append exercise.
APPEND_SPLIT_DATE = "2025-10-01"
PREVIEW_ROWS = 20

STATUS_SINCE_2020_SQL = (
    "SELECT status, COUNT(*) AS customer_count FROM customers "
    "WHERE created_date >= DATE '2020-01-01' GROUP BY status"
)
STATUS_COUNTS_SQL = (
    "SELECT status, COUNT(*) AS customer_count, COUNT(DISTINCT id) AS unique_customers "
    "FROM customers GROUP BY status"
)

# Results stated in SQL over the input tables.
CUSTOMERS_LOAD_COPY_SQL = "SELECT * FROM customers"
ACTIVE_CUSTOMERS_SQL = "SELECT * FROM customers WHERE status = 'active'"
CUSTOMER_COLUMN_SELECT_SQL = "SELECT id, name AS customer_name, status, created_date FROM customers"
CUSTOMER_STATUS_COUNTS_SQL = STATUS_COUNTS_SQL
CUSTOMERS_WITH_ORDERS_SQL = (
    "SELECT c.id, c.name, o.order_id, o.order_date, o.total_amount "
    "FROM customers c LEFT JOIN customer_orders o ON c.id = o.customer_id"
)
ORDERS_ENRICHED_SQL = """
SELECT *, CAST(total_amount * 1.2 AS DECIMAL(21,3)) AS amount_inc_vat,
       CASE WHEN total_amount >= 1000 THEN 'high' WHEN total_amount >= 100 THEN 'medium' ELSE 'low' END AS spend_tier
FROM customer_orders"""
TABLE_CTAS_COPY_SQL = "SELECT * FROM customer_orders"
TABLE_APPEND_HALVES_SQL = "SELECT * FROM customer_orders"
TABLE_OVERWRITE_RERUN_SQL = "SELECT * FROM customer_orders"


def _join_sql(kind: str, key: str = "CASE WHEN c.id IS NOT NULL THEN c.id ELSE o.customer_id END") -> str:
    return (
        f"SELECT {key} AS customer_id, c.name, o.order_id, o.order_date, o.total_amount "
        f"FROM customers c {kind} JOIN customer_orders o ON c.id = o.customer_id"
    )


JOIN_INNER_CUSTOMER_ORDERS_SQL = _join_sql("INNER")
JOIN_RIGHT_CUSTOMER_ORDERS_SQL = _join_sql("RIGHT")
JOIN_FULL_CUSTOMER_ORDERS_SQL = _join_sql("FULL")
JOIN_LEFT_USING_CUSTOMER_ID_SQL = (
    "SELECT c.customer_id, c.name, o.order_id, o.order_date, o.total_amount "
    "FROM customers c LEFT JOIN customer_orders o ON c.customer_id = o.customer_id"
)
ORDERS_PER_CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, order_count, valued_count, total_amount,
       {half_up_mean('total_amount', 'valued_count')} AS avg_amount
FROM (SELECT customer_id, count(*) AS order_count, count(total_amount) AS valued_count,
             CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount
      FROM customer_orders GROUP BY customer_id)"""
MIN_ORDER_AMOUNT_SQL = (
    "SELECT min(total_amount) AS min_amount, count(*) FILTER (WHERE total_amount IS NULL) AS null_amounts "
    "FROM customer_orders"
)
DISTINCT_STATUS_VALUES_SQL = "SELECT DISTINCT status FROM customers"
SQL_TEXT_QUERY_SQL = STATUS_SINCE_2020_SQL


def _checked(*checks: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], None]:
    def run(written: DataFrame) -> None:
        quality.enforce(quality.union_reports([c(written) for c in checks]))

    return run


# -- operations, as a team would call them ------------------------------------


def active_only(customers: DataFrame) -> DataFrame:
    """Customers whose status is exactly 'active'."""
    return relational.filter_equals(customers, "status", ACTIVE)


def status_is_active(active: DataFrame) -> DataFrame:
    """Check: no row has a status other than exactly 'active' (null violates)."""
    return quality.no_violations(active, F.col("status") != ACTIVE, "status_is_active")


def min_count_bound(counts: DataFrame) -> DataFrame:
    """Check: every per-status count is above zero and there is at least one group."""
    return quality.min_above(counts, "customer_count", 0, "min_customer_count_above_0")


def spend_tier_accepted(enriched: DataFrame) -> DataFrame:
    """Check: every spend tier is high, medium or low (null violates)."""
    return quality.accepted_values(enriched, "spend_tier", SPEND_TIERS, "accepted:spend_tier")


def vat_recomputed(enriched: DataFrame) -> DataFrame:
    """Check: every VAT-inclusive amount equals total_amount times 1.2 at 2 places."""
    return quality.recomputed(enriched, F.col("amount_inc_vat"), with_vat("total_amount"), "vat_recomputed")


def save_active_customers(customers: DataFrame, target: str) -> DataFrame:
    """Save the active customers, checking the filter kept rows, removed rows
    and left no other (or null) status."""
    return replace_table(
        active_only(customers),
        target,
        check=_checked(
            lambda t: quality.not_empty(t, "not_empty"),
            lambda t: quality.row_count_vs(t, customers, "fewer_after_filter", "<"),
            status_is_active,
        ),
    )


def save_status_counts(customers: DataFrame, target: str) -> DataFrame:
    """Save rows and distinct customers per status, checking the aggregate
    shrank the table and no group is empty."""
    return replace_table(
        relational.status_counts(customers),
        target,
        check=_checked(
            lambda t: quality.row_count_vs(t, customers, "fewer_after_aggregate", "<"),
            min_count_bound,
        ),
    )


# -- jobs -----------------------------------------------------------------------


def customers_load_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the customer master unchanged as a new table; check it is not
    empty and keeps the source's columns in order."""
    source = tables.customers(spark, data_dir)
    target = f"{fresh_schema(spark, 'ex')}.loaded_customers"
    return replace_table(
        source,
        target,
        check=_checked(
            lambda t: quality.not_empty(t, "not_empty"),
            lambda t: quality.columns_exact(t, source.columns, "columns_as_source"),
        ),
    )


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return customers whose status is exactly 'active'."""
    return save_active_customers(tables.customers(spark, data_dir), f"{fresh_schema(spark, 'ex')}.active_customers")


def customer_column_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return id, customer_name, status, created_date in that order."""
    return replace_table(
        relational.select_renamed(tables.customers(spark, data_dir)),
        f"{fresh_schema(spark, 'ex')}.customer_cols",
        check=_checked(
            lambda t: quality.columns_exact(t, SELECTED_COLUMNS),
            lambda t: quality.column_count(t, len(SELECTED_COLUMNS)),
        ),
    )


def customer_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save rows and distinct customers per status; return them largest first."""
    saved = save_status_counts(tables.customers(spark, data_dir), f"{fresh_schema(spark, 'ex')}.customer_counts")
    return saved.orderBy(F.desc("customer_count"), F.asc_nulls_last("status"))


def customers_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return every customer with each of their orders (or none)."""
    customers = tables.customers(spark, data_dir)
    joined = relational.customers_with_orders(customers, tables.customer_orders(spark, data_dir))
    return replace_table(
        joined,
        f"{fresh_schema(spark, 'ex')}.customers_with_orders",
        check=_checked(
            lambda t: quality.row_count_vs(t, customers, "not_fewer_after_left_join", ">="),
            lambda t: quality.columns_required(t, JOINED_COLUMNS),
        ),
    )


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return orders with the VAT-inclusive amount and spend tier."""
    return replace_table(
        relational.enrich_orders(tables.customer_orders(spark, data_dir)),
        f"{fresh_schema(spark, 'ex')}.orders_enriched",
        check=_checked(
            lambda t: quality.columns_required(t, ["amount_inc_vat", "spend_tier"]),
            spend_tier_accepted,
            vat_recomputed,
        ),
    )


def table_ctas_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from a SQL query over the orders; creating it again
    fails; reading it by SQL and by name gives equal tables."""
    view = f"orders_{run_token()}"
    tables.customer_orders(spark, data_dir).createOrReplaceTempView(view)
    target = f"{fresh_schema(spark, 'ex')}.orders_copy"
    created = create_table_as(spark, target, f"SELECT * FROM {view}")
    try:
        create_table_as(spark, target, f"SELECT * FROM {view}")
    except Exception as err:
        if "already exists" not in str(err).lower() and "ALREADY_EXISTS" not in str(err):
            raise
    else:
        raise RuntimeError(f"creating {target} twice did not fail")
    finally:
        spark.catalog.dropTempView(view)
    quality.enforce(quality.tables_equal(spark.sql(f"SELECT * FROM {target}"), spark.table(target)))
    return created


def join_inner_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers paired with each of their orders; unmatched rows on either side are left out."""
    return relational.join_customers_orders(
        tables.customers(spark, data_dir), tables.customer_orders(spark, data_dir), "inner"
    )


def join_right_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its matching customers, or once with a null name when none matches."""
    return relational.join_customers_orders(
        tables.customers(spark, data_dir), tables.customer_orders(spark, data_dir), "right"
    )


def join_full_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs plus every unmatched customer and every unmatched order."""
    return relational.join_customers_orders(
        tables.customers(spark, data_dir), tables.customer_orders(spark, data_dir), "full"
    )


def join_left_using_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join on the shared ``customer_id`` column, which appears once."""
    return relational.join_customers_orders(
        tables.customers(spark, data_dir), tables.customer_orders(spark, data_dir), "left", customer_key="customer_id"
    )


def orders_per_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count, valued count, total and half-up average amount per customer (null a group)."""
    return relational.orders_per_customer(tables.customer_orders(spark, data_dir))


def min_order_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest order value over all orders and the number of orders without one."""
    return relational.min_amount(tables.customer_orders(spark, data_dir))


def distinct_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer status values exactly as stored, null included."""
    return relational.distinct_values(tables.customers(spark, data_dir), "status")


def orders_preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any 20 orders, for a look at the data."""
    return relational.preview(tables.customer_orders(spark, data_dir), PREVIEW_ROWS)


def sql_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer a SQL text query over the registered customer table, after
    checking it equals the same query built from table operations."""
    customers = tables.customers(spark, data_dir)
    by_sql = spark.sql(STATUS_SINCE_2020_SQL.replace("FROM customers", "FROM {customers}"), customers=customers)
    by_ops = (
        customers.filter(F.col("created_date") >= F.lit("2020-01-01").cast("date"))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )
    quality.enforce(quality.tables_equal(by_sql, by_ops))
    return by_sql


def table_append_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders in two appends, the second with its columns in
    another order, matched by name; return the whole table."""
    orders = tables.customer_orders(spark, data_dir)
    target = f"{fresh_schema(spark, 'ex')}.orders_appended"
    early = F.col("order_date") < F.lit(APPEND_SPLIT_DATE).cast("date")
    append_by_name(orders.filter(early), target)
    rest = orders.filter(~F.coalesce(early, F.lit(False)))
    return append_by_name(rest.select(*reversed(rest.columns)), target)


def table_overwrite_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a table with the orders twice, then attempt a replacement whose
    query fails partway; the table stays whole and undoubled."""
    orders = tables.customer_orders(spark, data_dir)
    target = f"{fresh_schema(spark, 'ex')}.orders_replaced"
    replace_table(orders, target)
    replace_table(orders, target)
    failing = orders.withColumn(
        "order_id",
        F.when(F.col("order_date") >= F.lit(APPEND_SPLIT_DATE).cast("date"), F.raise_error("rewrite failed")).otherwise(
            F.col("order_id")
        ),
    )
    try:
        replace_table(failing, target)
    except Exception as err:
        if "rewrite failed" not in str(err):
            raise
    return spark.table(target)
