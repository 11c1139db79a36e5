"""Amounts in pounds, at the exchange rate of their day, and what they add up to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import tidy
from ledgerflow.operators.ordering import first_per_key

HOME = "GBP"


def valid_rates(rates: DataFrame) -> DataFrame:
    """The rate that counts for each currency and published day: of several, the
    latest published, then the one with the largest number. Rates that are null
    or not above 0 don't count."""
    usable = rates.withColumn("currency", tidy("currency", "upper", collapse=False)).where(
        "currency is not null and rate_date is not null and rate_to_gbp > 0"
    )
    latest = [F.col("published_at").desc_nulls_last(), F.col("rate_id").desc_nulls_last()]
    return first_per_key(usable, ["currency", "rate_date"], latest).select("currency", "rate_date", "rate_to_gbp")


def amounts_in_pounds(silver: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate_date`` and ``amount_gbp`` to cleaned transactions.

    A transaction takes the latest rate of its currency on or before its date.
    Nearly all transactions name one of a few currencies, so they are never
    sorted within one. Instead each rate is spread over the days it holds for,
    until the next one, and transactions find theirs by equality of currency and
    day. The last rates hold for good: later transactions look up the last day.
    """
    valid = valid_rates(rates)
    last_day = valid.agg(F.max("rate_date")).scalar()
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    until = F.coalesce(F.date_sub("next", 1), F.col("last_day"))
    daily = (
        valid.withColumns({"next": following, "last_day": last_day})
        .select(F.col("currency").alias("_currency"), "rate_date", "rate_to_gbp", F.explode(F.sequence("rate_date", until)).alias("_day"))
    )
    rows = silver.withColumn("_looked_up", F.when(F.col("transaction_date").isNotNull(), F.least("transaction_date", last_day)))
    found = rows.join(daily, (F.col("currency") == F.col("_currency")) & (F.col("_looked_up") == F.col("_day")) & (F.col("currency") != HOME), "left")
    pounds = F.when(F.col("currency") == HOME, F.col("amount")).otherwise(F.round(F.col("amount") * F.col("rate_to_gbp"), 2))
    return found.select(*silver.columns, "rate_date", pounds.cast("decimal(28,2)").alias("amount_gbp"))


def monthly_cash_flow(in_pounds: DataFrame, types: DataFrame) -> DataFrame:
    """Money in, money out and the running net per customer and month.

    The direction of a transaction is that of its type in ``types``; those with
    none, or of an unknown type, count as neither, but their month appears.
    """
    directions = types.select(F.col("type_code").alias("transaction_type"), "direction").distinct()
    dated = in_pounds.where("transaction_date is not null").withColumn("month", F.trunc("transaction_date", "month"))

    def total(direction: str):
        return F.coalesce(F.sum(F.when(F.col("direction") == direction, F.col("amount_gbp"))), F.lit(0)).cast("decimal(38,2)")

    months = (
        dated.join(directions, "transaction_type", "left").groupBy("customer_id", "month")
        .agg(
            total("credit").alias("money_in"), total("debit").alias("money_out"),
            F.count_if(F.col("direction").isin("credit", "debit") & F.col("amount_gbp").isNull()).alias("unvalued_count"),
        )
        .withColumn("net_flow", (F.col("money_in") - F.col("money_out")).cast("decimal(38,2)"))
    )
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "customer_id", "month", "money_in", "money_out", "net_flow",
        F.sum("net_flow").over(so_far).cast("decimal(38,2)").alias("running_net"), "unvalued_count",
    )
