"""Everyday relational work over customers and orders: filter, select,
aggregate, join and derive.

Joins are written so a hot customer (one id holding a large share of the
orders) never lands whole in one task: outer joins whose preserved side is
not the skewed side are split into an inner join, which adaptive execution
can split on both sides, and a null-padded anti join against pre-aggregated
distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import half_up_mean, spend_tier, with_vat

CUSTOMER_COLUMN_MAP = [
    ("id", "id"),
    ("name", "customer_name"),
    ("status", "status"),
    ("created_date", "created_date"),
]
ORDER_COLUMNS = ["order_id", "order_date", "total_amount"]


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; null never matches.
    Equality reaches the Parquet scan as a pushed filter."""
    return df.filter(F.col(column) == F.lit(value))


def select_renamed(df: DataFrame, mapping: list[tuple[str, str]] = CUSTOMER_COLUMN_MAP) -> DataFrame:
    """Pick, order and rename columns: ``[(source, target), ...]``."""
    return df.select(*[F.col(s).alias(t) for s, t in mapping])


def status_counts(customers: DataFrame, key: str = "status", id_column: str = "id") -> DataFrame:
    """Rows and distinct non-null ids per status value as stored (null is a
    group), largest group first. The distinct count shuffles on
    (status, id) first, so one big status never sits in a single task."""
    return (
        customers.groupBy(key)
        .agg(F.count(F.lit(1)).alias("customer_count"), F.count_distinct(id_column).alias("unique_customers"))
        .orderBy(F.desc("customer_count"), F.asc_nulls_last(key))
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column as stored, null included."""
    return df.select(column).distinct()


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows, for a look at the data; never used for a write."""
    return df.limit(n)


def enrich_orders(orders: DataFrame) -> DataFrame:
    """Add ``amount_inc_vat`` (exact, unrounded) and ``spend_tier``."""
    return orders.withColumns(
        {"amount_inc_vat": with_vat("total_amount"), "spend_tier": spend_tier("total_amount")}
    )


def orders_per_customer(orders: DataFrame) -> DataFrame:
    """Per customer (null is a group): orders, valued orders, total and
    half-up average of non-null amounts."""
    return (
        orders.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count("total_amount").alias("valued_count"),
            F.sum("total_amount").alias("total_amount"),
        )
        .withColumn("avg_amount", half_up_mean(F.col("total_amount"), F.col("valued_count")).cast("decimal(18,2)"))
    )


def min_amount(orders: DataFrame) -> DataFrame:
    """Smallest non-null amount (null for none) and the count of null amounts."""
    return orders.agg(
        F.min("total_amount").alias("min_amount"),
        F.count_if(F.col("total_amount").isNull()).alias("null_amounts"),
    )


def _distinct_keys(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.select(F.col(key).alias(alias)).filter(F.col(alias).isNotNull()).distinct()


def _null_padded(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Add typed null columns ``[(name, type), ...]``."""
    return df.withColumns({n: F.lit(None).cast(t) for n, t in columns})


def join_customers_orders(
    customers: DataFrame,
    orders: DataFrame,
    how: str,
    customer_key: str = "id",
    order_key: str = "customer_id",
    key_name: str = "customer_id",
    customer_columns: tuple[str, ...] = ("name",),
) -> DataFrame:
    """Join customers to orders on ``customers.customer_key = orders.order_key``.

    ``how`` is inner, left, right or full. The output key ``key_name`` is
    the customer's key where a customer row is present, else the order's.
    Null keys never match; repeated keys multiply rows.

    Left and full joins are assembled from an inner join plus null-padded
    anti joins against distinct keys, so the hot key on the order side is
    split by adaptive execution instead of being held in one task.
    """
    c = customers.select(F.col(customer_key).alias("__ck"), *customer_columns)
    o = orders.select(F.col(order_key).alias("__ok"), *ORDER_COLUMNS)
    types_c = [(f.name, f.dataType.simpleString()) for f in c.schema.fields if f.name != "__ck"]
    types_o = [(f.name, f.dataType.simpleString()) for f in o.schema.fields if f.name != "__ok"]
    out_cols = [key_name, *customer_columns, *ORDER_COLUMNS]

    matched = c.join(o, F.col("__ck") == F.col("__ok"), "inner").select(
        F.col("__ck").alias(key_name), *customer_columns, *ORDER_COLUMNS
    )
    if how == "inner":
        return matched

    lonely_customers = (
        c.join(_distinct_keys(o, "__ok", "__k"), F.col("__ck") == F.col("__k"), "left_anti")
        .transform(lambda d: _null_padded(d, types_o))
        .select(F.col("__ck").alias(key_name), *customer_columns, *ORDER_COLUMNS)
    )
    if how == "left":
        return matched.unionByName(lonely_customers).select(*out_cols)

    # Orders whose key matches no customer, including null keys. The anti join
    # keeps the (skewed) order side as its streamed, splittable side.
    lonely_orders = (
        o.join(_distinct_keys(c, "__ck", "__k"), F.col("__ok") == F.col("__k"), "left_anti")
        .transform(lambda d: _null_padded(d, types_c))
        .select(
            F.col("__ok").alias(key_name),
            *customer_columns,
            *ORDER_COLUMNS,
        )
    )
    if how == "right":
        return matched.unionByName(lonely_orders).select(*out_cols)
    if how == "full":
        return matched.unionByName(lonely_customers).unionByName(lonely_orders).select(*out_cols)
    raise ValueError(f"unknown join type {how!r}")


def customers_with_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer row with each matching order (``orders.customer_id =
    customers.id``), or one null-padded row when it has none."""
    return join_customers_orders(customers, orders, "left", key_name="id")
