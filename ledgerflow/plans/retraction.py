"""Taking faulty landed files back out of every layer.

Only the transactions that these files mention can change. They are cleaned
again from their remaining bronze rows, so a version that a faulty row had
replaced returns from quarantine to silver; everything else is copied as it is.

Bronze loses the files last. Until then it still tells which transactions to
clean again and what they were, so a request that was stopped is finished, and
reports the same changes, by repeating it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.cleaning import SILVER_COLUMNS, SILVER_POLICY, CleaningPolicy, clean_transactions, quarantine_rows, silver_values
from ledgerflow.operators.risk import RiskRules, gold_customer_rows
from ledgerflow.plans.layers import layer_table
from ledgerflow.session import ensure_checkpoint_dir
from ledgerflow.sources.catalog import drop_leftovers, publish, replace_table, stage_table


def silver_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Transactions of ``before`` whose silver row is gone from ``after``
    (``removed``) or differs there (``restored``), with old and new values."""
    old, new = (rows.select("transaction_id", F.struct(*SILVER_COLUMNS).alias(name)) for rows, name in ((before, "old"), (after, "new")))
    told = [F.col(f"{version}.{c}").alias(f"{version}_{c}") for c in ("customer_id", "amount", "landed_at") for version in ("old", "new")]
    return (
        old.join(new, "transaction_id", "left")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select("transaction_id", F.when(F.col("new").isNull(), "removed").otherwise("restored").alias("change"), *told)
    )


def retract_files(
    spark: SparkSession,
    prefix: str,
    file_names: Sequence[str],
    policy: CleaningPolicy = SILVER_POLICY,
    rules: RiskRules | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Take the landed files named in ``source_file`` out of the tables of a
    finished layered run, as if they had never landed, and return the
    transactions this changed (see ``silver_changes``).

    ``policy`` and ``rules`` are those of the run. Names are compared exactly;
    one that never landed, or that is gone already, changes nothing. A corrected
    file of the same name can be landed afterwards.
    """
    ensure_checkpoint_dir(spark)
    bronze, silver, gold = (layer_table(prefix, s) for s in ("bronze", "silver", "gold"))
    quarantine = f"{silver}_quarantine"
    faulty = F.coalesce(F.col("source_file").isin(list(file_names)), F.lit(False))
    transaction = silver_values(policy)["transaction_id"]
    landed = spark.table(bronze)
    named = landed.where(faulty).select(transaction.alias("_named")).where("_named is not null").distinct().checkpoint()

    def of_named(rows: DataFrame, how: str, key: Column = transaction) -> DataFrame:
        return rows.join(named, key == F.col("_named"), how)

    theirs = of_named(landed.select("*", "_metadata"), "left_semi").checkpoint()
    left = theirs.where(~faulty)
    cleaned = clean_transactions(left, policy).checkpoint()
    changes = silver_changes(clean_transactions(theirs, policy), cleaned).checkpoint()
    if landed.where(faulty).isEmpty():
        return changes
    new = {
        silver: of_named(spark.table(silver), "left_anti", F.col("transaction_id")).unionByName(cleaned),
        quarantine: of_named(spark.table(quarantine).where(~faulty), "left_anti").unionByName(quarantine_rows(left, policy)),
    }
    publish(spark, {name: stage_table(rows, name, fmt) for name, rows in new.items()}, fmt)
    replace_table(gold_customer_rows(spark.table(silver), rules), gold, fmt)
    replace_table(landed.where(~faulty), bronze, fmt)
    for name in (*new, gold, bronze):
        drop_leftovers(spark, name)
    return changes
