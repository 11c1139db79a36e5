"""The layered run: resuming after a stop, stopping at a failed check, and
the quarantine side output against a brute-force count."""

from __future__ import annotations

import re
import subprocess
import sys
from collections import Counter
from decimal import Decimal, InvalidOperation

import pytest

from ledgerflow.operators import quality
from ledgerflow.operators.cleaning import quarantine_rows
from ledgerflow.plans import layers
from ledgerflow.session import run_token
from ledgerflow.sources import tables
from ledgerflow.sources.catalog import ensure_schema, publish, replace_table, stage_table
from tests.conftest import data_dir
from tests.rows import LANDED_SCHEMA, landed


def _prefix(spark) -> str:
    prefix = f"p_{run_token()}"
    for stage in layers.STAGES:
        ensure_schema(spark, f"{prefix}_{stage}")
    return prefix


def _ingested(spark, prefix):
    return spark.table(layers.layer_table(prefix, "bronze")).select("_ingested_at").distinct().collect()


def test_resume_skips_completed_stages(spark):
    landed_rows = tables.txn_raw(spark, data_dir("sf0.001"))
    prefix = _prefix(spark)
    assert layers.run_layers(spark, landed_rows, prefix, stages=("bronze", "silver")) is None
    before = _ingested(spark, prefix)
    assert not spark.catalog.tableExists(layers.layer_table(prefix, "gold"))
    summary = layers.run_layers(spark, landed_rows, prefix, resume=True)
    assert _ingested(spark, prefix) == before
    assert summary.count() >= 1
    log = spark.table(f"{prefix}_bronze.{layers.LOG_TABLE}").filter("fingerprint IS NOT NULL")
    assert sorted(r["stage"] for r in log.collect()) == ["bronze", "gold", "silver"]
    # Different input: nothing counts as complete, so bronze runs again.
    layers.run_layers(spark, landed_rows.limit(100), prefix, resume=True)
    assert spark.table(layers.layer_table(prefix, "bronze")).count() == 100


def test_resume_runs_again_after_another_input(spark):
    prefix = _prefix(spark)
    one = spark.createDataFrame([landed("1", "1")], LANDED_SCHEMA)
    two = spark.createDataFrame([landed("2", "1"), landed("3", "2")], LANDED_SCHEMA)
    layers.run_layers(spark, one, prefix)
    layers.run_layers(spark, two, prefix)
    layers.run_layers(spark, one, prefix, resume=True)
    assert [r["transaction_id"] for r in spark.table(layers.layer_table(prefix, "silver")).collect()] == [1]


def test_a_stage_that_was_started_again_is_not_complete(spark, monkeypatch):
    prefix = _prefix(spark)
    rows = spark.createDataFrame([landed("1", "1")], LANDED_SCHEMA)
    layers.run_layers(spark, rows, prefix)

    def stop(*_args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(layers, "build_silver", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            layers.run_layers(spark, rows, prefix)
    # Gold is whole, but it runs again because silver does.
    assert layers.completed_stages(spark, prefix, layers.input_fingerprint(rows)) == {"bronze", "gold"}


def test_the_fingerprint_is_the_same_in_another_process(spark):
    folder = data_dir("sf0.001")
    code = (
        "from ledgerflow.session import build_session; from ledgerflow.sources.tables import txn_raw; "
        "from ledgerflow.plans.layers import input_fingerprint; spark = build_session(master='local[1]'); "
        f"print(input_fingerprint(txn_raw(spark, {folder!r}).filter('amount > 1')))"
    )
    other = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True, timeout=120)
    rows = tables.txn_raw(spark, folder)
    assert other.stdout.split()[-1] == layers.input_fingerprint(rows.filter("amount > 1"))
    assert other.stdout.split()[-1] != layers.input_fingerprint(rows.filter("amount > 2"))


def test_tables_are_published_together_or_not_at_all(spark):
    schema = f"{_prefix(spark)}_bronze"
    old, new = spark.range(1), spark.range(2)
    replace_table(old, f"{schema}.a")
    with pytest.raises(Exception):
        publish(spark, {f"{schema}.a": stage_table(new, f"{schema}.a"), f"{schema}.b": f"{schema}.missing"})
    assert spark.table(f"{schema}.a").count() == 1
    assert [t.name for t in spark.catalog.listTables(schema) if not t.isTemporary] == ["a"]


def test_failed_check_stops_the_run_and_keeps_later_tables(spark):
    prefix = _prefix(spark)
    good = spark.createDataFrame([landed("1", "1")], LANDED_SCHEMA)
    layers.run_layers(spark, good, prefix)
    # Made-up rows that all lack a customer id, so silver would be empty.
    bad = spark.createDataFrame([landed("2", "unknown"), landed("3", None)], LANDED_SCHEMA)
    with pytest.raises(quality.CheckFailed, match="not_empty:silver"):
        layers.run_layers(spark, bad, prefix)
    assert [r["transaction_id"] for r in spark.table(layers.layer_table(prefix, "silver")).collect()] == [1]
    assert spark.table(layers.layer_table(prefix, "gold")).count() == 1


def _whole(v):
    v = (v or "").strip(" \t")
    return int(v) if re.fullmatch(r"[+-]?[0-9]+", v) else None


def _amount(v):
    v = (v or "").strip(" \t")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v):
        return None
    try:
        return Decimal(v)
    except InvalidOperation:
        return None


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_quarantine_reasons_match_a_brute_force_count(spark, table_set):
    folder = data_dir(table_set)
    prefix = _prefix(spark)
    bronze = replace_table(tables.txn_raw(spark, folder), f"{prefix}_bronze.transactions")
    got = Counter(r["reject_reason"] for r in quarantine_rows(bronze).collect())
    expected = Counter()
    valid_per_id = Counter()
    for r in tables.txn_raw(spark, folder).collect():
        tid, cid, amount = _whole(r["transaction_id"]), _whole(r["customer_id"]), _amount(r["amount"])
        if tid is None:
            expected["missing_transaction_id"] += 1
        elif cid is None:
            expected["missing_customer_id"] += 1
        elif amount is not None and amount < 0:
            expected["negative_amount"] += 1
        else:
            valid_per_id[tid] += 1
    expected["superseded"] = sum(n - 1 for n in valid_per_id.values())
    assert got == +expected
