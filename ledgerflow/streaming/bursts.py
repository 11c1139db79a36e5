"""Bursts of failed payments, found while transactions stream in.

Each micro-batch adds its failures to a table of counts per customer and day.
A burst is a run of failures that lie close together, and a failure that lands
late can start, extend or join bursts. So after each batch the bursts of the
customers in it are worked out anew from their daily counts, and those that
changed are reported. A customer has at most one count for each day and batch,
however many payments they make.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.reports import LATE_AFTER_DAYS
from ledgerflow.operators.risk import FAILED_TYPE
from ledgerflow.streaming.dedup import start_first_arrivals
from ledgerflow.streaming.ingest import BATCH, replace_batch

#: Failures at most so many days apart belong together, and so many make a burst.
GAP_DAYS, LEAST_FAILURES = 7, 3


def daily_failures(rows: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Failures per customer and day among cleaned rows. Rows without a date,
    and those that landed ``late_after_days`` days after it or later, don't count."""
    deadline = F.date_add("transaction_date", late_after_days).cast(rows.schema["landed_at"].dataType)
    failed = rows.where((F.col("transaction_type") == FAILED_TYPE) & (F.col("landed_at") < deadline))
    return failed.groupBy("customer_id", "transaction_date").agg(F.count("*").alias("failed_count"))


def failure_bursts(failures: DataFrame, gap_days: int = GAP_DAYS, least: int = LEAST_FAILURES) -> DataFrame:
    """The bursts among daily failures: customer_id, first_date, last_date and
    failed_count. A day may have several rows, one from each batch."""
    by_date = Window.partitionBy("customer_id").orderBy("transaction_date")
    apart = F.datediff("transaction_date", F.lag("transaction_date").over(by_date)) > gap_days
    return (
        failures.groupBy("customer_id", "transaction_date")
        .agg(F.sum("failed_count").alias("failed_count"))
        .withColumn("_apart", apart)
        .withColumn("_run", F.count_if("_apart").over(by_date))
        .groupBy("customer_id", "_run")
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            F.sum("failed_count").alias("failed_count"),
        )
        .where(F.col("failed_count") >= least)
        .drop("_run")
    )


def start_failure_bursts(
    landed: DataFrame, table: str, failures: str, reports: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start a query that reports bursts in the stream ``landed``.

    First arrivals go to ``table`` and daily failures to ``failures``; every
    batch adds the bursts that are new or changed since the one before to
    ``reports``. A batch repeated after a stop replaces its own rows in all
    three, so no failure is lost or counted twice. The tables belong to
    ``checkpoint``: a new one needs new tables.
    """
    spark = landed.sparkSession

    def report(rows: DataFrame, batch_id: int) -> None:
        replace_batch(daily_failures(rows), failures, batch_id)
        spark.catalog.refreshTable(failures)
        stored = spark.table(failures).where(F.col(BATCH) <= batch_id)
        touched = stored.where(F.col(BATCH) == batch_id).select("customer_id").distinct()
        theirs = stored.join(touched, "customer_id", "left_semi")
        known = failure_bursts(theirs.where(F.col(BATCH) < batch_id))
        replace_batch(failure_bursts(theirs).join(known, known.columns, "left_anti"), reports, batch_id)
        spark.catalog.refreshTable(reports)

    return start_first_arrivals(landed, table, checkpoint, available_now=available_now, then=report)
