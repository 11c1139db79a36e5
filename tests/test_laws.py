"""Laws the jobs promise, checked on the test tables: conservation of rows and
totals, idempotence, independence from partitioning, approximation bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerflow.jobs import layers as layer_jobs
from ledgerflow.jobs import streaming as streaming_jobs
from ledgerflow.jobs.exercises import orders_preview_limit
from ledgerflow.jobs import profiling as profiling_jobs
from ledgerflow.operators import cleaning, profiling
from ledgerflow.operators.risk import gold_customer_rows, risk_summary
from ledgerflow.sources import tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def landed(spark):
    return tables.txn_raw(spark, data_dir("sf0.001"))


def test_quarantine_and_silver_partition_bronze(spark):
    folder = data_dir("odd")
    quarantine = layer_jobs.quarantine_rejected_rows(spark, folder)
    silver = cleaning.clean_transactions(tables.txn_raw(spark, folder))
    landed = tables.txn_raw(spark, folder)
    assert quarantine.count() + silver.count() == landed.count()
    reasons = {r["reject_reason"] for r in quarantine.select("reject_reason").distinct().collect()}
    assert reasons <= {"missing_transaction_id", "missing_customer_id", "negative_amount", "superseded"}
    # Every quarantined row is a landed row, as often as it was landed at most.
    extra = quarantine.drop("reject_reason").exceptAll(landed)
    assert extra.count() == 0


def test_gold_conserves_silver(landed):
    silver = cleaning.clean_transactions(landed)
    gold = gold_customer_rows(silver)
    s = silver.agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("a")).first()
    g = gold.agg(F.sum("transaction_count").alias("n"), F.sum("total_amount").alias("a")).first()
    assert (s["n"], s["a"]) == (g["n"], g["a"])
    assert gold.filter(F.col("risk_profile").isNull()).count() == 0
    summary = risk_summary(gold).agg(F.sum("customer_count")).first()[0]
    assert summary == gold.count()


def test_cleaning_is_deterministic_under_any_partitioning(landed):
    base = cleaning.clean_transactions(landed)
    for parts in (1, 5, 13):
        shuffled = landed.repartition(parts, F.rand(parts))
        assert cleaning.clean_transactions(shuffled).exceptAll(base).count() == 0


def test_standardising_is_idempotent(landed):
    once = cleaning.standardise_text(landed)
    assert cleaning.standardise_text(once).exceptAll(once).count() == 0


def test_dedupe_laws(landed):
    once = cleaning.dedupe_exact(landed)
    assert once.count() == once.distinct().count()
    # Every landed row equals some output row (nulls compare equal).
    assert landed.distinct().exceptAll(once).count() == 0
    assert cleaning.dedupe_exact(once).exceptAll(once).count() == 0
    latest = cleaning.latest_landed_per_id(landed)
    assert latest.count() == latest.select("transaction_id").distinct().count()


def test_cardinality_within_five_percent(spark):
    folder = data_dir("sf0.01")
    approx = {r["column_name"]: r["approx_distinct"] for r in profiling_jobs.profile_cardinality_approx(spark, folder).collect()}
    landed = tables.txn_raw(spark, folder)
    exact = landed.agg(*[F.count_distinct(c).alias(c) for c in landed.columns]).first().asDict()
    for column, n in exact.items():
        assert abs(approx[column] - n) <= 0.05 * n, column


def test_quantiles_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    got = {r["transaction_type"]: r for r in profiling_jobs.amount_quantiles_approx(spark, folder).collect()}
    silver = cleaning.clean_transactions(tables.txn_raw(spark, folder)).filter(F.col("amount").isNotNull())
    values = {}
    for r in silver.select("transaction_type", "amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for type_, amounts in values.items():
        amounts.sort()
        n = len(amounts)
        row = got[type_]
        assert row["n"] == n and row["p50"] <= row["p90"] <= row["p99"]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(amounts) if v == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (type_, name)


def test_profiles_find_seeded_defects(landed):
    dup = profiling.profile_duplicates(landed).first()
    assert dup["duplicate_rows"] == dup["total_rows"] - dup["distinct_rows"] >= 0
    types = {r["column_name"]: r["failed_cast"] for r in profiling.profile_types(landed).collect()}
    assert set(types) == {"transaction_id", "customer_id", "transaction_date", "amount"}
    strings = {r["column_name"]: r for r in profiling.profile_strings(landed).collect()}
    for r in strings.values():
        assert r["distinct_folded"] <= r["distinct_raw"]


@pytest.mark.parametrize("job", ["bronze_landing", "bronze_stream_ingest", "bronze_incremental_files"])
def test_bronze_loads_round_trip_the_landed_rows(spark, job):
    folder = data_dir("sf0.001")
    fn = getattr(layer_jobs, job, None) or getattr(streaming_jobs, job)
    bronze = fn(spark, folder)
    landed = tables.txn_raw(spark, folder)
    assert bronze.columns == landed.columns + ["_ingested_at", "_source_file"]
    rows = bronze.drop("_ingested_at", "_source_file")
    assert rows.count() == landed.count()
    assert rows.exceptAll(landed).count() == 0 and landed.exceptAll(rows).count() == 0
    assert bronze.filter(F.col("_source_file") != "transactions.csv").count() == 0


def test_preview_is_a_sub_multiset(spark):
    folder = data_dir("sf0.001")
    preview = orders_preview_limit(spark, folder)
    assert preview.count() == 20
    assert preview.exceptAll(tables.customer_orders(spark, folder)).count() == 0
