"""Switching tables, retracting landed files, and reports over time, on small
made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Observation

from ledgerflow.operators import profiling, risk
from ledgerflow.operators.cleaning import clean_transactions
from ledgerflow.plans import layers, retraction
from ledgerflow.session import run_token
from ledgerflow.sources import catalog
from ledgerflow.sources.catalog import append_by_name, drop_leftovers, ensure_schema, replace_table
from tests.rows import LANDED_SCHEMA, T0, landed


class Killed(BaseException):
    """Ends the code under test like a killed process: no handler cleans up."""


@pytest.mark.parametrize("step", range(4))
def test_a_process_killed_while_switching_leaves_one_whole_version(spark, monkeypatch, step):
    schema = f"switch_{run_token()}"
    ensure_schema(spark, schema)
    name = f"{schema}.t"
    replace_table(spark.range(3), name)
    with monkeypatch.context() as m:
        calls = []

        def killed(original):
            def run(*args):
                if len(calls) == step:
                    raise Killed
                calls.append(args)
                return original(*args)

            return run

        m.setattr(catalog, "_point", killed(catalog._point))
        m.setattr(catalog, "drop_table", killed(catalog.drop_table))
        try:
            replace_table(spark.range(5), name)
        except Killed:
            pass
    rows = 3 if step == 0 else 5
    assert spark.table(name).count() == rows
    drop_leftovers(spark, name)
    assert [t["tableName"] for t in spark.sql(f"SHOW TABLES IN {schema}").where("not isTemporary").collect()] == ["t"]
    assert spark.table(name).count() == rows
    replace_table(spark.range(7), name)
    replace_table(spark.createDataFrame([("other columns",)], "a string"), name)
    assert spark.table(name).collect()[0][0] == "other columns"


def test_figures_gathered_while_writing_equal_a_scan(spark, small_dir):
    raw, seen = layers.with_audit(spark.read.parquet(f"{small_dir}/txn_raw.parquet")), Observation()
    raw.observe(seen, *profiling.landed_figures(raw)).write.format("noop").mode("overwrite").save()
    scanned, gathered = profiling.landed_profile(raw), profiling.landed_profile(raw, seen.get)
    assert sorted(map(tuple, scanned.collect())) == sorted(map(tuple, gathered.collect()))
    assert all(r["observed"] == 0 for r in profiling.landed_profile(raw.limit(0)).collect())


BAD, LATER = "bad.csv", T0 + dt.timedelta(days=1)
ROWS = [
    landed("1", "1"), landed("01", "2", landed_at=LATER, source_file=BAD),  # restored
    landed("2", "1", source_file=BAD), landed("2", "1", source_file=BAD),  # removed
    landed("3", "1", landed_at=LATER), landed("3", "9", source_file=BAD),  # was superseded already
    landed("4", "1", amount="-1"), landed("4", "1", source_file=BAD),  # only an invalid row is left
    landed("5", "3"), landed("5", "3", source_file=BAD),  # an equal row is left
    landed(None, "1", source_file=BAD), landed(None, "1"), landed("6", "4", source_file=None), landed("7", "4", source_file="BAD.csv"),
]


def _run(spark, rows) -> str:
    prefix = f"r_{run_token()}"
    layers.run_layers(spark, spark.createDataFrame(rows, LANDED_SCHEMA), prefix)
    return prefix


def _state(spark, prefix) -> dict:
    tables = {s: layers.layer_table(prefix, s) for s in layers.STAGES} | {"quarantine": f"{prefix}_silver.transactions_quarantine"}
    return {s: sorted(map(repr, spark.table(t).drop("_ingested_at").collect())) for s, t in tables.items()}


@pytest.fixture(scope="module")
def without_files(spark) -> dict:
    return _state(spark, _run(spark, [r for r in ROWS if r[-2] != BAD]))


@pytest.mark.parametrize("stop", [None, "publish", "gold", "bronze"])
def test_a_retraction_equals_a_run_without_the_files(spark, monkeypatch, without_files, stop):
    prefix = _run(spark, ROWS)
    before = _state(spark, prefix)
    assert retraction.retract_files(spark, prefix, ["never landed", "Bad.csv"]).isEmpty() and _state(spark, prefix) == before
    if stop:
        with monkeypatch.context() as m:
            real = getattr(retraction, "publish" if stop == "publish" else "replace_table")

            def stopping(*args):
                if stop == "publish" or args[1].startswith(f"{prefix}_{stop}"):
                    raise Killed
                return real(*args)

            m.setattr(retraction, real.__name__, stopping)
            with pytest.raises(Killed):
                retraction.retract_files(spark, prefix, [BAD])
    changes = {r["transaction_id"]: (r["change"], r["old_customer_id"], r["new_customer_id"]) for r in retraction.retract_files(spark, prefix, [BAD]).collect()}
    assert changes == {1: ("restored", 2, 1), 2: ("removed", 1, None), 4: ("removed", 1, None)}
    assert _state(spark, prefix) == without_files
    assert retraction.retract_files(spark, prefix, [BAD]).isEmpty()
    # A corrected file of the same name is landed.
    corrected = spark.createDataFrame([landed("2", "5", source_file=BAD)], LANDED_SCHEMA)
    append_by_name(layers.with_audit(corrected), layers.layer_table(prefix, "bronze"))
    assert layers.build_silver(spark, prefix).where("transaction_id = 2 and customer_id = 5").count() == 1


def test_a_backtest_labels_customers_as_they_were_known_when_the_month_began(spark):
    def on(month, day=1):
        return dt.datetime(2025, month, day)

    rows = [
        landed("1", "1", date="2025-01-05", type_="error", landed_at=on(1, 6)),  # High in February
        landed("1", "1", date="2025-01-05", landed_at=on(2, 9)),  # corrected: Low from March
        landed("2", "1", date="2025-02-03", landed_at=on(3)),  # landed at midnight: not known in March yet
        landed("3", "1", date="2025-03-03", type_="error", landed_at=on(3, 4)),
        landed("4", "1", date="2025-04-03", landed_at=on(4, 4)),  # one of three failed: High
        landed("5", "2", date="2025-01-05", landed_at=on(1, 6)),
        landed("5", "3", date="2025-01-05", landed_at=on(2, 6)),  # moves to another customer in March
        landed("6", "2", date="2025-03-05", landed_at=on(3, 6)), landed("7", "3", date="2025-03-05", landed_at=on(3, 6)),
        landed("8", "3", date=None, landed_at=on(3, 6)), landed("9", "3", date="2025-03-09", landed_at=None),
    ]
    got = {(r["month"].month, r["risk_profile"]): tuple(r)[2:] for r in risk.rule_backtest(spark.createDataFrame(rows, LANDED_SCHEMA)).collect()}
    assert got == {
        (1, None): (2, 2, 0, 0.0), (2, "High"): (1, 1, 0, 0.0), (3, "Low"): (2, 3, 1, 1 / 3), (3, None): (1, 1, 0, 0.0), (4, "High"): (1, 1, 0, 0.0),
    }


def test_the_retracted_transactions_are_gathered_from_bronze_once(spark, monkeypatch):
    prefix, cleaned_again = _run(spark, ROWS), []
    original = retraction.quarantine_rows
    monkeypatch.setattr(retraction, "quarantine_rows", lambda rows, policy: cleaned_again.append(rows) or original(rows, policy))
    retraction.retract_files(spark, prefix, [BAD])
    assert "Join" not in cleaned_again[0]._jdf.queryExecution().optimizedPlan().toString()
