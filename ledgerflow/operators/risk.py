"""Per-customer metrics, the credit-risk label and the risk summary."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import half_up_mean
from ledgerflow.operators.cleaning import silver_candidates, silver_order
from ledgerflow.operators.ordering import first_per_key

FAILED_TYPE = "error"
RISK_LABELS = ["Low", "Medium", "High"]
DEFAULT_RISK = "Low"

GOLD_COLUMNS = [
    "customer_id",
    "transaction_count",
    "valued_count",
    "failed_count",
    "total_amount",
    "avg_amount",
    "risk_profile",
]


def customer_metrics(
    silver: DataFrame,
    key: str | list[str] = "customer_id",
    amount: str = "amount",
    failed: Column | None = None,
) -> DataFrame:
    """One row per customer: transactions, valued transactions, failed
    transactions, total and half-up average amount.

    One hash aggregate; partial aggregation runs before the shuffle, so a
    customer with a large share of all rows costs one row per map task.
    """
    failed = F.col("transaction_type") == FAILED_TYPE if failed is None else failed
    return (
        silver.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.count(amount).alias("valued_count"),
            F.count_if(F.coalesce(failed, F.lit(False))).alias("failed_count"),
            F.sum(amount).alias("total_amount"),
        )
        .withColumn(
            "avg_amount",
            half_up_mean(F.col("total_amount"), F.col("valued_count")).cast("decimal(18,2)"),
        )
    )


def share_at_least(part: str, whole: str, percent: int) -> Column:
    """``part`` is at least ``percent``% of ``whole``, in exact integers."""
    return F.col(part) * 100 >= F.col(whole) * percent


#: Shares, in percent, from which a customer is High or Medium: failed
#: transactions for both, and transactions without an amount for High.
HIGH_PCT, MEDIUM_PCT, MISSING_PCT = 25, 18, 10

#: A condition on gold's columns, as a column or as SQL text, and its label.
RiskRules = Sequence[tuple[Column | str, str]]


def many_missing() -> Column:
    """Many of a customer's transactions lack an amount."""
    return (F.col("transaction_count") - F.col("valued_count")) * 100 >= F.col("transaction_count") * MISSING_PCT


def default_risk_rules() -> RiskRules:
    """Many failed transactions or many without an amount make a customer High,
    a moderate share of failures Medium; everyone else is Low."""
    return [
        (share_at_least("failed_count", "transaction_count", HIGH_PCT) | many_missing(), "High"),
        (share_at_least("failed_count", "transaction_count", MEDIUM_PCT), "Medium"),
    ]


def with_risk_profile(
    metrics: DataFrame,
    rules: RiskRules | None = None,
    default: str = DEFAULT_RISK,
    column: str = "risk_profile",
) -> DataFrame:
    """Label each row by ordered ``(condition, label)`` rules; the first true
    condition wins, and a row no rule matches (or whose conditions are null)
    gets ``default``, so the label is never null."""
    rules = default_risk_rules() if rules is None else rules
    label = F.lit(default)
    for cond, value in reversed(list(rules)):
        cond = F.expr(cond) if isinstance(cond, str) else cond
        label = F.when(F.coalesce(cond, F.lit(False)), value).otherwise(label)
    return metrics.withColumn(column, label)


def gold_customer_rows(silver: DataFrame, rules: RiskRules | None = None) -> DataFrame:
    """Silver transactions to the gold table's rows: metrics plus risk label."""
    return customer_metrics(silver).transform(with_risk_profile, rules).select(*GOLD_COLUMNS)


def threshold_comparison(gold: DataFrame, most: int = 50) -> DataFrame:
    """How many customers each choice of failure thresholds labels High, Medium
    and Low: a row for each ``1 <= medium_pct < high_pct <= most``.

    A whole percentage is reached exactly if the rounded-down share reaches it,
    so customers are first counted per percent; the thresholds are then looked
    up in these counts. Customers without many amounts stay High.
    """
    percent = F.when(many_missing(), most + 1).otherwise(F.least(F.expr("failed_count * 100 div transaction_count"), F.lit(most)))
    counted = gold.groupBy(percent.alias("percent")).agg(F.count("*").alias("n"))
    reached = [F.coalesce(F.sum(F.when(F.col("percent") >= p, F.col("n"))), F.lit(0)) for p in range(most + 1)]
    pairs = (
        counted.agg(F.array(*reached).alias("reached"))  # by percent, from 0: all customers
        .select("reached", F.explode(F.sequence(F.lit(2), F.lit(most))).alias("high_pct"))
        .select("reached", "high_pct", F.explode(F.sequence(F.lit(1), F.col("high_pct") - 1)).alias("medium_pct"))
    )

    def at(percent: Column) -> Column:
        return F.get("reached", percent)

    high, medium = at(F.col("high_pct")), at(F.col("medium_pct"))
    return pairs.select(
        "high_pct", "medium_pct", high.alias("high_count"), (medium - high).alias("medium_count"), (at(F.lit(0)) - medium).alias("low_count")
    )


def label_changes(landed: DataFrame, earlier: dt.datetime) -> DataFrame:
    """Customers whose risk label differs between a run at the time ``earlier``
    and one over everything landed since, with labels and transaction counts.

    Both runs are worked out together. Of each transaction, the best row landed
    before that time and the best later one are kept, which takes one row of
    each per task before the shuffle; the earlier run sees the first, the
    latest run the better of the two. Customers in only one run have nulls for
    the other.
    """
    before = F.coalesce(F.col("landed_at") < F.lit(str(earlier)).cast(landed.schema["landed_at"].dataType), F.lit(False))
    best = first_per_key(silver_candidates(landed).withColumn("_before", before), ["transaction_id", "_before"], silver_order())
    rank = F.row_number().over(Window.partitionBy("transaction_id").orderBy(*silver_order()))
    runs = F.array(F.when(F.col("_before"), "old"), F.when(F.col("_rank") == 1, "new"))
    seen = best.withColumn("_rank", rank).withColumn("_run", F.explode(F.array_compact(runs)))
    gold = customer_metrics(seen, ["_run", "customer_id"]).transform(with_risk_profile)

    def of(run: str, column: str) -> Column:
        return F.max(F.when(F.col("_run") == run, F.col(column))).alias(f"{run}_{column}")

    both = gold.groupBy("customer_id").agg(*[of(run, c) for c in ("risk_profile", "transaction_count") for run in ("old", "new")])
    return both.filter(~F.col("old_risk_profile").eqNullSafe(F.col("new_risk_profile")))


def rule_backtest(landed: DataFrame, rules: RiskRules | None = None) -> DataFrame:
    """What customers did in each calendar month, by the risk label they had when
    it began: month, risk_profile, customer_count, txn_count, failed_count and
    failure_share. The label is null for customers unknown at that time.

    A label rests on the rows landed before the month, and a transaction's best
    version can change from month to month. So each version enters its
    customer's figures in the month after it landed, and leaves them when a
    later one replaces it. Running sums over these changes give the figures at
    the start of every month, without cleaning the data once per month.
    """
    known_from = F.add_months(F.trunc("landed_at", "month"), 1)
    versions = first_per_key(silver_candidates(landed).withColumn("_from", known_from), ["transaction_id", "_from"], silver_order())
    latest_first = Window.partitionBy("transaction_id").orderBy(F.desc_nulls_last("_from"))

    def event(month: Column, weight: int, outcome: bool) -> Column:
        return F.when(month.isNotNull(), F.struct(month.alias("month"), F.lit(weight).alias("weight"), F.lit(int(outcome)).alias("outcome")))

    last = F.row_number().over(latest_first) == 1
    events = versions.select(
        "customer_id",
        "amount",
        F.coalesce(F.col("transaction_type") == FAILED_TYPE, F.lit(False)).cast("int").alias("failed"),
        F.col("_from"),
        F.lag("_from").over(latest_first).alias("_until"),
        F.when(last, F.trunc("transaction_date", "month")).alias("_month"),
    ).withColumn("_event", F.explode(F.array_compact(F.array(
        event(F.col("_from"), 1, False), event(F.when(F.col("_from").isNotNull(), F.col("_until")), -1, False), event(F.col("_month"), 0, True)
    ))))
    weight, outcome = F.col("_event.weight"), F.col("_event.outcome")
    monthly = events.groupBy("customer_id", F.col("_event.month").alias("month")).agg(
        F.sum(weight).alias("transaction_count"),
        F.sum(weight * F.col("amount").isNotNull().cast("int")).alias("valued_count"),
        F.sum(weight * F.col("failed")).alias("failed_count"),
        F.sum(weight * F.coalesce("amount", F.lit(0))).alias("total_amount"),
        F.sum(outcome).alias("_outcomes"),
        F.sum(outcome * F.col("failed")).alias("_failures"),
    )
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    known = monthly.withColumns({c: F.sum(c).over(so_far) for c in ("transaction_count", "valued_count", "failed_count", "total_amount")})
    known = known.where("_outcomes > 0").withColumn("total_amount", F.when(F.col("valued_count") > 0, F.col("total_amount")))
    known = known.withColumn("avg_amount", half_up_mean(F.col("total_amount"), F.col("valued_count")).cast("decimal(18,2)"))
    labelled = with_risk_profile(known, rules).withColumn("risk_profile", F.when(F.col("transaction_count") > 0, F.col("risk_profile")))
    return (
        labelled.groupBy("month", "risk_profile")
        .agg(F.count("*").alias("customer_count"), F.sum("_outcomes").alias("txn_count"), F.sum("_failures").alias("failed_count"))
        .withColumn("failure_share", F.col("failed_count") / F.col("txn_count"))
    )


def risk_summary(gold: DataFrame) -> DataFrame:
    """Customers per risk label, with their mean per-customer average
    (``avg_customer_amount``) and their mean per-transaction amount
    (``avg_transaction_amount``), both rounded half-up to 2 places."""
    return gold.groupBy("risk_profile").agg(
        F.count(F.lit(1)).alias("customer_count"),
        half_up_mean(F.sum("avg_amount"), F.count("avg_amount")).cast("double").alias("avg_customer_amount"),
        half_up_mean(F.sum("total_amount"), F.sum("valued_count")).cast("double").alias("avg_transaction_amount"),
    )
