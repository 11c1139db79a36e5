"""Incremental jobs: landed transactions merged batch by batch (one batch per
landing quarter) into silver, and gold refreshed for the customers each batch
touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs import sqlparts
from ledgerflow.jobs.workspace import fresh_prefix
from ledgerflow.plans import layers
from ledgerflow.plans.incremental import LayerMerger, landing_batches
from ledgerflow.sources import tables

SILVER_MERGE_UPSERT_SQL = sqlparts.SILVER
GOLD_INCREMENTAL_REFRESH_SQL = sqlparts.GOLD
BATCH_UNIT = "quarter"


def _merger(spark: SparkSession, data_dir: str, with_gold: bool) -> tuple[LayerMerger, DataFrame]:
    landed = tables.txn_raw(spark, data_dir)
    prefix = fresh_prefix(spark, "merge")
    merger = LayerMerger(
        spark,
        layers.layer_table(prefix, "silver"),
        layers.layer_table(prefix, "gold") if with_gold else None,
    )
    merger.create(landed)
    return merger, landed


def silver_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed transactions into silver one landing quarter at a
    time, then merge the first batch again (a no-op); return silver."""
    merger, landed = _merger(spark, data_dir, with_gold=False)
    batches = landing_batches(landed, BATCH_UNIT)
    merger.run(batches)
    if batches:
        merger.merge(*batches[0])
    return merger.silver_rows()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batches into silver and refresh only the touched customers'
    gold rows after each; return gold."""
    merger, landed = _merger(spark, data_dir, with_gold=True)
    merger.run(landing_batches(landed, BATCH_UNIT))
    return merger.gold_rows()
