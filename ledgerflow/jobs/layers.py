"""Jobs of the layered bronze -> silver -> gold run.

Each job reads ``txn_raw`` (the transactions as landed) from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.jobs import sqlparts
from ledgerflow.jobs.workspace import fresh_prefix
from ledgerflow.operators import quality
from ledgerflow.operators.cleaning import clean_transactions
from ledgerflow.operators.relational import enrich_orders
from ledgerflow.operators.risk import RISK_LABELS, gold_customer_rows, risk_summary
from ledgerflow.plans import layers
from ledgerflow.sources import tables
from ledgerflow.sources.catalog import replace_table

# What the layer jobs return, stated in SQL over the input tables.
SILVER_CLEANING_SQL = sqlparts.SILVER
GOLD_CUSTOMER_RISK_SQL = sqlparts.GOLD
RISK_SUMMARY_REPORT_SQL = sqlparts.RISK_SUMMARY
LAYERED_RISK_RUN_SQL = sqlparts.RISK_SUMMARY
LAYERED_RUN_RESUME_SQL = sqlparts.RISK_SUMMARY
CHECK_LAYERS_NOT_EMPTY_SQL = sqlparts.with_gold(
    """
SELECT 'not_empty:bronze' AS "check", count(*) AS observed, count(*) > 0 AS passed FROM txn_raw
UNION ALL SELECT 'not_empty:silver', count(*), count(*) > 0 FROM silver
UNION ALL SELECT 'not_empty:gold', count(*), count(*) > 0 FROM gold"""
)
DATA_QUALITY_REPORT_SQL = sqlparts.with_gold(
    """
, tiers AS (SELECT CASE WHEN total_amount >= 1000 THEN 'high' WHEN total_amount >= 100 THEN 'medium'
                        ELSE 'low' END AS spend_tier FROM customer_orders),
checks AS (
  SELECT 'not_empty:bronze' AS "check", count(*) AS observed FROM txn_raw
  UNION ALL SELECT 'not_empty:silver', count(*) FROM silver
  UNION ALL SELECT 'not_empty:gold', count(*) FROM gold
  UNION ALL SELECT 'accepted:spend_tier', count(*) FILTER (WHERE spend_tier IS NULL OR spend_tier NOT IN ('high', 'medium', 'low')) FROM tiers
  UNION ALL SELECT 'accepted:risk_profile', count(*) FILTER (WHERE risk_profile IS NULL OR risk_profile NOT IN ('Low', 'Medium', 'High')) FROM gold
  UNION ALL SELECT 'silver_customer_known', count(*) FROM silver s WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = s.customer_id)
  UNION ALL SELECT 'orders_customer_known', count(*) FROM customer_orders o
            WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = o.customer_id)
  UNION ALL SELECT 'silver_unique_transaction_id', count(*) FROM (SELECT transaction_id FROM silver GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'gold_total_matches_silver',
            CASE WHEN (SELECT sum(amount) FROM silver) IS NOT DISTINCT FROM (SELECT sum(total_amount) FROM gold) THEN 0 ELSE 1 END)
SELECT "check", CAST(observed AS BIGINT) AS observed,
       CASE WHEN "check" LIKE 'not_empty:%' THEN observed > 0 ELSE observed = 0 END AS passed
FROM checks"""
)


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land txn_raw unchanged, plus audit columns, into a bronze table and
    return the table read back."""
    prefix = fresh_prefix(spark, "bronze")
    return layers.build_bronze(tables.txn_raw(spark, data_dir), prefix)


def _through(spark: SparkSession, data_dir: str, label: str, last: str) -> str:
    prefix = fresh_prefix(spark, label)
    layers.run_layers(spark, tables.txn_raw(spark, data_dir), prefix, stages=layers.STAGES[: layers.STAGES.index(last) + 1])
    return prefix


def silver_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and clean txn_raw; return the written silver table."""
    prefix = _through(spark, data_dir, "silver", "silver")
    return spark.table(layers.layer_table(prefix, "silver"))


def gold_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze, silver and gold; return the written gold table."""
    prefix = _through(spark, data_dir, "gold", "gold")
    return spark.table(layers.layer_table(prefix, "gold"))


def risk_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per risk label with their average values, as one lazy plan
    from landed rows to the summary (no tables written)."""
    silver = clean_transactions(tables.txn_raw(spark, data_dir))
    return risk_summary(gold_customer_rows(silver))


def layered_risk_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole layered run for a fresh prefix; returns the risk summary of
    the written gold table."""
    prefix = fresh_prefix(spark, "run")
    return layers.run_layers(spark, tables.txn_raw(spark, data_dir), prefix)


def layered_run_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped after silver, then resumed: bronze and silver are
    skipped as complete for this input and gold runs; returns the summary."""
    landed = tables.txn_raw(spark, data_dir)
    prefix = fresh_prefix(spark, "resume")
    layers.run_layers(spark, landed, prefix, stages=("bronze", "silver"))
    return layers.run_layers(spark, landed, prefix, resume=True)


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze and silver; return the quarantine table written beside silver."""
    prefix = _through(spark, data_dir, "quarantine", "silver")
    return spark.table(layers.layer_table(prefix, "silver") + "_quarantine")


def check_layers_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty checks of the three written layer tables; raises naming
    every failed check."""
    prefix = _through(spark, data_dir, "nonempty", "gold")
    report = quality.union_reports(
        [quality.table_not_empty(spark, layers.layer_table(prefix, s), f"not_empty:{s}") for s in layers.STAGES]
    )
    return quality.enforce(report)


def layer_quality_report(spark: SparkSession, prefix: str, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every check of a completed layered run over ``prefix``, one row per check."""
    silver = spark.table(layers.layer_table(prefix, "silver"))
    gold = spark.table(layers.layer_table(prefix, "gold"))
    dupes = silver.groupBy("transaction_id").count().filter(F.col("count") > 1)
    totals = quality.merge_one_rows([silver.agg(F.sum("amount").alias("a")), gold.agg(F.sum("total_amount").alias("b"))])
    return quality.union_reports(
        [
            *[quality.table_not_empty(spark, layers.layer_table(prefix, s), f"not_empty:{s}") for s in layers.STAGES],
            quality.accepted_values(enrich_orders(orders), "spend_tier", ["high", "medium", "low"], "accepted:spend_tier"),
            quality.accepted_values(gold, "risk_profile", RISK_LABELS, "accepted:risk_profile"),
            quality.unmatched_keys(silver, "customer_id", customers, "id", "silver_customer_known"),
            quality.unmatched_keys(orders, "customer_id", customers, "id", "orders_customer_known"),
            quality.no_violations(dupes, F.lit(True), "silver_unique_transaction_id"),
            quality.no_violations(totals, ~F.col("a").eqNullSafe(F.col("b")), "gold_total_matches_silver"),
        ]
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the layers, gather every check into one report, save the report as
    a table beside gold and return it read back."""
    prefix = _through(spark, data_dir, "dq", "gold")
    report = layer_quality_report(
        spark, prefix, tables.customers(spark, data_dir), tables.customer_orders(spark, data_dir)
    )
    return replace_table(report, f"{prefix}_gold.quality_report")
