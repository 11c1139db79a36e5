"""Business reports over cleaned transactions, gold metrics, orders and the
customer dimension.

Joins here are between one-row-per-key tables (the dimension, gold, and
orders pre-aggregated per customer), so no key is hot; big inputs are
aggregated before they meet a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.parse import parse_iso_date, parse_whole_number
from ledgerflow.functions.text import tidy
from ledgerflow.operators.cleaning import is_valid_row, silver_order, silver_values
from ledgerflow.operators.ordering import first_per_key
from ledgerflow.operators.risk import FAILED_TYPE, with_risk_profile

# A landed row is late when it lands this many days (or more) after
# midnight at the start of its transaction date.
LATE_AFTER_DAYS = 3


def _failed():
    return F.col("transaction_type") == FAILED_TYPE


def _value_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("txn_count"),
        F.count("amount").alias("valued_count"),
        F.sum("amount").alias("total_amount"),
    ]


def monthly_customer_spend(silver: DataFrame) -> DataFrame:
    """Per customer and calendar month (first day): transactions, valued
    transactions, total value and failed transactions; undated rows skipped."""
    return (
        silver.filter(F.col("transaction_date").isNotNull())
        .withColumn("month", F.trunc("transaction_date", "month"))
        .groupBy("customer_id", "month")
        .agg(*_value_aggs(), F.count_if(_failed()).alias("failed_count"))
    )


def daily_type_totals(silver: DataFrame) -> DataFrame:
    """Per transaction date and type: transactions, valued ones and total."""
    return (
        silver.filter(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date", "transaction_type")
        .agg(*_value_aggs())
    )


def merchant_totals(silver: DataFrame) -> DataFrame:
    """Per merchant, with case and spacing variants merged: transactions,
    total value and distinct customers."""
    return (
        silver.withColumn("merchant_key", tidy("merchant", "lower", collapse=True))
        .filter(F.col("merchant_key").isNotNull())
        .groupBy("merchant_key")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("amount").alias("total_amount"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )


def failure_rate_by_channel(silver: DataFrame) -> DataFrame:
    """Per channel and currency (null its own value): transactions, failed
    transactions, their share and the total value."""
    return (
        silver.groupBy("channel", "currency")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.count_if(_failed()).alias("failed_count"),
            F.sum("amount").alias("total_amount"),
        )
        .select(
            "channel",
            "currency",
            "txn_count",
            "failed_count",
            (F.col("failed_count") / F.col("txn_count")).alias("failure_share"),
            "total_amount",
        )
    )


def customer_activity_span(silver: DataFrame) -> DataFrame:
    """Per customer: first and last transaction date, distinct active days,
    undated transactions and the span in days."""
    d = F.col("transaction_date")
    return (
        silver.groupBy("customer_id")
        .agg(
            F.min(d).alias("first_date"),
            F.max(d).alias("last_date"),
            F.count_distinct(d).alias("active_days"),
            F.count_if(d.isNull()).alias("undated_count"),
        )
        .withColumn("span_days", F.datediff("last_date", "first_date"))
    )


def top_customers(gold: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest total value, ranked 1..n; equal
    totals rank the smaller customer id first. Each map task keeps its own
    top ``n`` before the merge, so no full sort happens."""
    order = [F.col("total_amount").desc(), F.col("customer_id").asc()]
    top = gold.filter(F.col("total_amount").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("spend_rank"),
        "customer_id",
        "total_amount",
        "transaction_count",
        "risk_profile",
    )


def known_ids(customers: DataFrame, key: str = "id") -> DataFrame:
    """Distinct non-null customer ids, deduplicated before any join."""
    return customers.select(F.col(key).alias("__id")).filter(F.col("__id").isNotNull()).distinct()


def orphan_rows(df: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Rows of ``df`` whose ``key`` names no known customer."""
    return df.join(known_ids(customers), F.col(key) == F.col("__id"), "left_anti")


def customer_360(dimension: DataFrame, orders: DataFrame, gold: DataFrame) -> DataFrame:
    """One row per dimension customer: profile, order totals and transaction
    risk metrics. Orders are aggregated per customer before the join."""
    per_customer = orders.groupBy(F.col("customer_id").alias("__oc")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("order_total")
    )
    g = gold.select(
        F.col("customer_id").alias("__gc"), "transaction_count", "total_amount", "risk_profile"
    )
    return (
        dimension.select("id", "name", "status")
        .join(per_customer, F.col("id") == F.col("__oc"), "left")
        .join(g, F.col("id") == F.col("__gc"), "left")
        .select(
            "id",
            "name",
            "status",
            F.coalesce("order_count", F.lit(0)).alias("order_count"),
            "order_total",
            F.coalesce("transaction_count", F.lit(0)).alias("transaction_count"),
            "total_amount",
            "risk_profile",
        )
    )


def risk_by_status(gold: DataFrame, dimension: DataFrame) -> DataFrame:
    """Gold customers per (dimension status, risk label)."""
    dim = dimension.select(F.col("id").alias("__id"), "status")
    return (
        gold.join(dim, F.col("customer_id") == F.col("__id"), "left")
        .groupBy("status", "risk_profile")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )


def tier_by_status(enriched_orders: DataFrame, dimension: DataFrame) -> DataFrame:
    """Orders and value per (dimension status, spend tier). Orders are first
    aggregated per (customer, tier), so the join sees one row per pair."""
    pre = enriched_orders.groupBy("customer_id", "spend_tier").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("v")
    )
    dim = dimension.select(F.col("id").alias("__id"), "status")
    return (
        pre.join(dim, F.col("customer_id") == F.col("__id"), "left")
        .groupBy("status", "spend_tier")
        .agg(F.sum("n").alias("order_count"), F.sum("v").cast("decimal(28,2)").alias("total_amount"))
    )


def late_arrival_by_file(landed: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per landed file: rows, dated rows, rows landing ``late_after_days`` or
    more after midnight of their date, the largest delay in whole days and
    the first and last landing time."""
    day = parse_iso_date("transaction_date")
    landed_type = landed.schema["landed_at"].dataType
    deadline = F.date_add(day, late_after_days).cast(landed_type)
    return landed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(day).alias("dated_rows"),
        F.count_if(F.col("landed_at") >= deadline).alias("late_rows"),
        F.max(F.datediff(F.to_date("landed_at"), day)).alias("max_delay_days"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def transaction_resends(landed: DataFrame) -> DataFrame:
    """Per transaction id whose valid rows came in more than one landed file:
    its first valid arrival against its silver survivor, and whether amount,
    date or customer changed between them.

    Three one-row-per-id results (file count, first arrival, survivor) are
    each computed with map-side pruning and then joined on the id.
    """
    rows = landed.select(*[v.alias(k) for k, v in silver_values().items()], "source_file").filter(is_valid_row())
    files = (
        rows.groupBy("transaction_id")
        .agg(F.count_distinct("source_file").alias("landed_files"))
        .filter(F.col("landed_files") > 1)
    )
    order = silver_order()
    first_order = [F.col("landed_at").asc_nulls_last()] + order[1:]
    keep = ["transaction_id", "landed_at", "amount", "transaction_date", "customer_id"]
    first = first_per_key(rows, ["transaction_id"], first_order).select(
        "transaction_id", *[F.col(c).alias(f"first_{c}") for c in keep[1:]]
    )
    last = first_per_key(rows, ["transaction_id"], order).select(
        "transaction_id", *[F.col(c).alias(f"final_{c}") for c in keep[1:]]
    )
    out = files.join(first, "transaction_id").join(last, "transaction_id")
    return out.select(
        "transaction_id",
        "landed_files",
        "first_landed_at",
        "final_landed_at",
        "first_amount",
        "final_amount",
        "first_transaction_date",
        "final_transaction_date",
        "first_customer_id",
        "final_customer_id",
        (~F.col("first_amount").eqNullSafe(F.col("final_amount"))).alias("amount_changed"),
        (~F.col("first_transaction_date").eqNullSafe(F.col("final_transaction_date"))).alias("date_changed"),
        (F.col("first_customer_id") != F.col("final_customer_id")).alias("customer_changed"),
    )


def reference_reuse(landed: DataFrame) -> DataFrame:
    """Payment references shared by more than one transaction id, a fraud
    and data-quality signal. References are trimmed and upper-cased; only
    rows with a readable transaction id count. Distinct counts shuffle on
    (reference, id) first, so a much-reused reference is spread out."""
    rows = landed.select(
        tidy("reference", "upper", collapse=False).alias("reference"),
        parse_whole_number("transaction_id").alias("transaction_id"),
        parse_whole_number("customer_id").alias("customer_id"),
        "landed_at",
    ).filter(F.col("reference").isNotNull() & F.col("transaction_id").isNotNull())
    return (
        rows.groupBy("reference")
        .agg(
            F.count_distinct("transaction_id").alias("transaction_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.count(F.lit(1)).alias("row_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("transaction_count") > 1)
    )


def merchant_category_totals(silver: DataFrame) -> DataFrame:
    """Totals per merchant category: the last word of the tidied, lower-cased
    merchant name (such as 'pharmacy' or 'garage')."""
    key = tidy("merchant", "lower", collapse=True)
    return (
        silver.withColumn("merchant_key", key)
        .filter(F.col("merchant_key").isNotNull())
        .withColumn("category", F.element_at(F.split("merchant_key", " "), -1))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("amount").alias("total_amount"),
            F.count_distinct("merchant_key").alias("merchant_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )


def risk_label_by_month(silver: DataFrame) -> DataFrame:
    """Each customer's risk label as it stood at the end of every calendar
    month in which they transacted, from their dated silver rows up to that
    month.

    Rows are first aggregated per (customer, month), map-side; the running
    totals then use a window per customer whose rows are that customer's
    active months, so no window holds more rows than there are months.
    """
    monthly = (
        silver.filter(F.col("transaction_date").isNotNull())
        .withColumn("month", F.trunc("transaction_date", "month"))
        .groupBy("customer_id", "month")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("amount").alias("v"),
            F.count_if(_failed()).alias("f"),
            F.sum("amount").alias("a"),
        )
    )
    w = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = monthly.select(
        "customer_id",
        "month",
        F.sum("n").over(w).alias("transaction_count"),
        F.sum("v").over(w).alias("valued_count"),
        F.sum("f").over(w).alias("failed_count"),
        F.sum("a").over(w).alias("total_amount"),
    )
    return with_risk_profile(running).select(
        "customer_id", "month", "transaction_count", "valued_count", "failed_count", "total_amount", "risk_profile"
    )
