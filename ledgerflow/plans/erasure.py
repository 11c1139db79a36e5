"""Erasing customers from every layer.

A transaction may have been landed several times, under different customers. If
any of its rows names an erased customer, all its rows go. Nothing of another
transaction changes by that, so silver and quarantine lose the same transactions
as bronze, and only gold is worked out anew.

Bronze is erased last. Until then it still tells which transactions to erase, so
a request that was stopped is finished by repeating it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.cleaning import silver_values
from ledgerflow.operators.positions import POSITION, not_at, position
from ledgerflow.operators.risk import RiskRules, gold_customer_rows
from ledgerflow.plans.layers import layer_table
from ledgerflow.session import ensure_checkpoint_dir
from ledgerflow.sources.catalog import drop_leftovers, replace_table


def _without(rows: DataFrame, keys: DataFrame, key: Column) -> DataFrame:
    """``rows`` whose ``key`` isn't among ``keys``; those without a key stay."""
    return rows.join(keys.toDF("_erased"), key == F.col("_erased"), "left_anti")


def erase_customers(
    spark: SparkSession, prefix: str, customer_ids: DataFrame, others: Mapping[str, str], rules: RiskRules | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Erase customers from the tables of a finished layered run, and report
    each table's rows before and after: table_name, rows_before, rows_left.

    ``customer_ids`` has one column of customer numbers. ``others`` names further
    tables and the column that holds the customer number there. A landed row
    without a transaction number goes if it names an erased customer itself.
    Earlier versions that an interrupted write left behind are dropped too; for
    a table format that keeps its history, vacuum the tables afterwards.
    """
    ensure_checkpoint_dir(spark)
    ids = customer_ids.toDF("customer_id").where("customer_id is not null").distinct().checkpoint()
    bronze, silver, gold = (layer_table(prefix, s) for s in ("bronze", "silver", "gold"))
    quarantine = f"{silver}_quarantine"
    transaction, customer = (silver_values()[c] for c in ("transaction_id", "customer_id"))
    named = spark.table(bronze).select(transaction.alias("transaction_id"), customer.alias("customer_id")).join(ids, "customer_id", "left_semi")
    transactions = named.where("transaction_id is not null").select("transaction_id").distinct().checkpoint()

    def left(table: str, *named: tuple[DataFrame, Column]) -> DataFrame:
        """A table's rows but those whose key is among the keys it comes with.
        Only keys are shuffled to find these, and rows without one aren't."""
        gone = [
            spark.table(table).select(*position(), key.alias("_key")).where("_key is not null").join(keys.toDF("_key"), "_key", "left_semi")
            for keys, key in named
        ]
        rows = spark.table(table).select(F.struct("*").alias("_row"), *position())
        return not_at(rows, reduce(DataFrame.union, gone).select(*POSITION)).select("_row.*")

    def landed_left(table: str) -> DataFrame:
        return left(table, (transactions, transaction), (ids, F.when(transaction.isNull(), customer)))

    counted = []

    def replace(name: str, table: str, rows: DataFrame) -> None:
        before = spark.table(table).count()
        counted.append((name, before, replace_table(rows, table, fmt).count()))
        drop_leftovers(spark, table)

    for table, column in others.items():
        replace(table.split(".")[-1], table, _without(spark.table(table), ids, F.col(column)))
    replace("quarantine", quarantine, landed_left(quarantine))
    replace("silver", silver, left(silver, (transactions, F.col("transaction_id"))))
    replace("gold", gold, gold_customer_rows(spark.table(silver), rules))
    replace("bronze", bronze, landed_left(bronze))
    return spark.createDataFrame(counted, "table_name string, rows_before long, rows_left long")
