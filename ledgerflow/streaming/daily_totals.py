"""Daily totals per transaction type, with late data counted apart.

Every micro-batch of cleaned rows is summed per (date, type), and these exact
partial sums are stored; reading adds them up. A row counts towards its total
if it landed before midnight at the start of its date plus ``LATE_AFTER_DAYS``
days, and is counted as late otherwise. That depends on the row alone, so rows
delivered long after newer ones are counted in full, also for a closed day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.reports import LATE_AFTER_DAYS

_KEYS = ("transaction_date", "transaction_type")


def partial_totals(rows: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Sums per (date, type) of one batch of cleaned rows; rows without a date
    are left out, and rows without a landing time are late."""
    deadline = F.date_add("transaction_date", late_after_days).cast(rows.schema["landed_at"].dataType)
    on_time = F.coalesce(F.col("landed_at") < deadline, F.lit(False))
    counted = F.when(on_time, F.col("amount"))
    return (
        rows.filter(F.col("transaction_date").isNotNull())
        .groupBy(*_KEYS)
        .agg(
            F.count_if(on_time).alias("txn_count"),
            F.count(counted).alias("valued_count"),
            F.sum(counted).cast("decimal(28,2)").alias("total_amount"),
            F.count_if(~on_time).alias("late_count"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def current_totals(partials: DataFrame) -> DataFrame:
    """The total of every (date, type) with counted rows, closed or open."""
    totals = partials.groupBy(*_KEYS).agg(
        F.sum("txn_count").alias("txn_count"),
        F.sum("valued_count").alias("valued_count"),
        F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"),
    )
    return totals.filter(F.col("txn_count") > 0)


def late_counts(partials: DataFrame) -> DataFrame:
    """The side output: rows per (date, type) that landed too late to count."""
    late = partials.groupBy(*_KEYS).agg(F.sum("late_count").alias("late_count"))
    return late.filter(F.col("late_count") > 0)


def closed_days(partials: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Dates whose deadline the newest landing time has passed: any row that
    lands from now on is late for them."""
    clock = partials.agg(F.max("last_landed_at")).first()[0]
    deadline = F.date_add("transaction_date", late_after_days).cast(partials.schema["last_landed_at"].dataType)
    return partials.filter(deadline <= F.lit(clock)).select("transaction_date").distinct()
