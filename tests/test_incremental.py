"""Incremental merges end in exactly the batch result, whatever the batch
order, and merging a batch again changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.cleaning import clean_transactions
from ledgerflow.operators.risk import gold_customer_rows
from ledgerflow.plans.incremental import LayerMerger, landing_batches
from ledgerflow.session import run_token, session_conf
from ledgerflow.sources import tables
from ledgerflow.sources.catalog import ensure_schema
from tests.conftest import data_dir
from tests.rows import LANDED_SCHEMA, T0, landed


def test_merge_in_reverse_order_with_a_repeat(spark):
    landed = tables.txn_raw(spark, data_dir("sf0.001"))
    schema = f"m_{run_token()}"
    ensure_schema(spark, schema)
    merger = LayerMerger(spark, f"{schema}.silver", f"{schema}.gold", buckets=4)
    merger.create(landed)
    batches = landing_batches(landed, "quarter")
    assert len(batches) > 2
    for batch_id, rows in reversed(batches):
        merger.merge(batch_id, rows)
    merger.merge(*batches[-1])
    silver = clean_transactions(landed)
    assert merger.silver_rows().exceptAll(silver).count() == 0
    assert silver.exceptAll(merger.silver_rows()).count() == 0
    gold = gold_customer_rows(silver)
    assert merger.gold_rows().exceptAll(gold).count() == 0
    assert gold.exceptAll(merger.gold_rows()).count() == 0
    # A run over the same batches skips every batch already logged.
    merger.run(batches)
    assert merger.merged_batches() == {b for b, _ in batches}


def test_rows_landing_later_in_a_merged_period_are_merged(spark, monkeypatch):
    landed = tables.txn_raw(spark, data_dir("sf0.001")).filter("landed_at < '2025-04-01'")
    middle = landed.selectExpr("percentile_approx(landed_at, 0.5)").first()[0]
    schema = f"m_{run_token()}"
    ensure_schema(spark, schema)
    merger = LayerMerger(spark, f"{schema}.silver", f"{schema}.gold", buckets=4)
    merger.create(landed)
    with monkeypatch.context() as patch:  # the first run stops before gold
        patch.setattr(merger, "_apply_delta", lambda seq: (_ for _ in ()).throw(Stop()))
        with pytest.raises(Stop):
            merger.run(landing_batches(landed.filter(F.col("landed_at") <= F.lit(middle)), "quarter"))
    merger.run(landing_batches(landed, "quarter"))
    silver = clean_transactions(landed)
    gold = gold_customer_rows(silver)
    assert merger.silver_rows().exceptAll(silver).count() == 0 and silver.exceptAll(merger.silver_rows()).count() == 0
    assert merger.gold_rows().exceptAll(gold).count() == 0 and gold.exceptAll(merger.gold_rows()).count() == 0


class Stop(RuntimeError):
    """Stands for a run stopped partway."""


def test_merges_recover_from_stops_at_every_step(spark, monkeypatch):
    import ledgerflow.plans.incremental as incremental

    landed = tables.txn_raw(spark, data_dir("sf0.001"))
    schema = f"m_{run_token()}"
    ensure_schema(spark, schema)
    merger = LayerMerger(spark, f"{schema}.silver", f"{schema}.gold", buckets=4)
    merger.create(landed)
    batches = landing_batches(landed, "quarter")

    def stop(*args, **kwargs):
        raise Stop()

    # Stop each batch at a different step: before silver changes, between the
    # silver and gold writes, and before the batch is logged.
    steps = [(incremental, "upsert_latest"), (merger, "_apply_delta"), (incremental, "_log")]
    for i, batch in enumerate(batches):
        target, name = steps[i % len(steps)]
        with monkeypatch.context() as patch:
            patch.setattr(target, name, stop)
            if name == "upsert_latest":
                patch.setattr(merger, "_apply_delta", stop)
            with pytest.raises(Stop):
                merger.merge(*batch)
        if i + 1 < len(batches):
            with pytest.raises(RuntimeError, match="stopped partway"):
                merger.merge(*batches[i + 1])
        merger.run(batches[: i + 1])
    merger.run(batches)
    silver = clean_transactions(landed)
    gold = gold_customer_rows(silver)
    assert merger.silver_rows().exceptAll(silver).count() == 0 and silver.exceptAll(merger.silver_rows()).count() == 0
    assert merger.gold_rows().exceptAll(gold).count() == 0 and gold.exceptAll(merger.gold_rows()).count() == 0


@pytest.mark.parametrize("with_gold", [True, False])
def test_a_merge_leaves_the_files_of_stored_rows_as_they_are(spark, with_gold):
    later = T0 + dt.timedelta(days=1)
    first = [landed(str(i), str(i % 5)) for i in range(1, 30)]
    second = [landed("1", "7", landed_at=later), landed("2", "2", amount="1.00"), landed("3", "3"), landed("40", "1")]
    schema = f"m_{run_token()}"
    ensure_schema(spark, schema)
    merger = LayerMerger(spark, f"{schema}.silver", f"{schema}.gold" if with_gold else None, buckets=4)
    batches = [spark.createDataFrame(rows, LANDED_SCHEMA) for rows in (first, second, first + second)]
    merger.create(batches[0])
    merger.merge("first", batches[0])
    stored = set(spark.table(merger.silver).inputFiles())
    merger.merge("second", batches[1])
    merger.merge("second", batches[1])
    assert stored <= set(spark.table(merger.silver).inputFiles())
    silver = clean_transactions(batches[2])
    assert sorted(merger.silver_rows().collect()) == sorted(silver.collect())
    if with_gold:
        assert sorted(merger.gold_rows().collect()) == sorted(gold_customer_rows(silver).collect())


def test_stored_rows_are_neither_shuffled_nor_sorted_when_many_are_replaced(spark):
    first = [landed(str(i), str(i % 5)) for i in range(1, 30)]
    second = [landed(str(i), "7", landed_at=T0 + dt.timedelta(days=1)) for i in range(1, 20)]
    schema = f"m_{run_token()}"
    ensure_schema(spark, schema)
    merger = LayerMerger(spark, f"{schema}.silver", buckets=4)
    batches = [spark.createDataFrame(rows, LANDED_SCHEMA) for rows in (first, second)]
    merger.create(batches[0])
    merger.run(zip(("first", "second"), batches))
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):  # as if there were too many to send
        plan = merger.silver_rows()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan
    assert sorted(merger.silver_rows().collect()) == sorted(clean_transactions(batches[0].union(batches[1])).collect())
