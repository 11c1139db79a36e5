"""How likely each customer's next payments are to fail, learned from the past.

A customer with few payments says little about themselves, and one with many
says a lot. So the share of failures of all customers counts as a number of
extra payments added to each customer's own. How many is learned: the choice
that best predicts the last months of history from the months before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.cleaning import clean_transactions
from ledgerflow.operators.risk import FAILED_TYPE
from ledgerflow.session import ensure_checkpoint_dir

#: Numbers of extra payments to choose from, and the one taken where history is too short to tell.
STRENGTHS, DEFAULT_STRENGTH = (1, 2, 4, 8, 12, 16, 24, 32, 48, 64, 128, 256, 512, 1024), 24
#: The last days of history, which the choice is tested on.
TESTED_DAYS = 90


def smoothed(failed: Column, count: Column, overall: Column, strength: int) -> Column:
    """The failure share of a customer after ``strength`` payments that fail as
    often as those of all customers. It is above 0 and below 1 if ``overall`` is."""
    return (failed + overall * strength) / (count + strength)


def _overall(failed: int | None, count: int | None) -> Column:
    return F.lit(((failed or 0) + 1) / ((count or 0) + 2))


def learn_strength(counts: DataFrame) -> int:
    """The entry of ``STRENGTHS`` with the least log loss on later payments.

    ``counts`` has, per customer, early_failed and early_count to predict from,
    and late_failed and late_count to be predicted.
    """
    known = counts.where("early_count > 0 and late_count > 0")
    total = counts.agg(F.sum("early_failed"), F.sum("early_count")).first()
    losses = []
    for strength in STRENGTHS:
        p = smoothed(F.col("early_failed"), F.col("early_count"), _overall(*total), strength)
        losses.append(-F.sum(F.col("late_failed") * F.log(p) + (F.col("late_count") - F.col("late_failed")) * F.log(1 - p)))
    found = known.agg(*losses).first()
    return DEFAULT_STRENGTH if found[0] is None else min(zip(found, STRENGTHS, strict=True))[1]


def failure_forecast(landed: DataFrame, cutoff: dt.datetime, tested_days: int = TESTED_DAYS) -> DataFrame:
    """The chance that a later payment of each customer fails.

    Only rows landed before ``cutoff`` are used, cleaned as silver is. Returns
    customer_id, history_count and failure_probability (above 0 and below 1)
    for every customer they name. Payments without a date count as early ones
    when the strength is learned. An empty history gives an empty table.
    """
    spark = landed.sparkSession
    before = F.col("landed_at") < F.lit(str(cutoff)).cast(landed.schema["landed_at"].dataType)
    late = F.coalesce(F.col("transaction_date") >= F.lit((cutoff - dt.timedelta(days=tested_days)).date()), F.lit(False))
    failed = F.col("transaction_type") == FAILED_TYPE
    ensure_checkpoint_dir(spark)
    # One short row per customer, stored because it is read three times.
    counts = (
        clean_transactions(landed.where(before))
        .groupBy("customer_id")
        .agg(
            F.count_if(~late).alias("early_count"),
            F.count_if(~late & failed).alias("early_failed"),
            F.count_if(late).alias("late_count"),
            F.count_if(late & failed).alias("late_failed"),
        )
        .checkpoint()
    )
    count, failures = F.col("early_count") + F.col("late_count"), F.col("early_failed") + F.col("late_failed")
    overall = _overall(*counts.agg(F.sum(failures), F.sum(count)).first())
    chance = smoothed(failures, count, overall, learn_strength(counts))
    return counts.select("customer_id", count.alias("history_count"), chance.alias("failure_probability"))
