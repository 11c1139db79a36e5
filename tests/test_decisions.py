"""Rates, rules, policies and erasure on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from ledgerflow.operators import currency, risk
from ledgerflow.operators.cleaning import  clean_transactions, quarantine_rows
from ledgerflow.operators.rules import Rule, rows_meeting, rule_report
from ledgerflow.plans import erasure, layers
from ledgerflow.session import run_token, session_conf
from ledgerflow.sources import catalog
from ledgerflow.sources.catalog import ensure_schema, replace_table
from tests.rows import LANDED_SCHEMA, T0, landed

RATES = "rate_id long, currency string, rate_date date, rate_to_gbp decimal(12,6), published_at timestamp_ntz"


def day(d: int) -> dt.date:
    return dt.date(2025, 3, d)


def test_amounts_take_the_latest_rate_of_their_day(spark):
    rates = spark.createDataFrame([
        (1, " eur", day(3), Decimal("0.8"), T0), (2, "EUR", day(3), Decimal("0.805"), T0 + dt.timedelta(1)), (9, "EUR", day(3), Decimal("0.9"), None),
        (4, "EUR", day(5), None, T0), (5, "EUR", day(6), Decimal("0"), T0), (6, "EUR", day(8), Decimal("0.7"), T0),
        (7, None, day(1), Decimal("5"), T0), (8, "GBP", day(1), Decimal("2"), T0), (10, "USD", day(20), Decimal("0.5"), T0),
    ], RATES)
    rows = [
        (1, "EUR", day(2), "10"), (2, "EUR", day(3), "0.10"), (3, "EUR", day(7), "1.01"), (4, "EUR", day(8), "1"), (5, "EUR", dt.date(2031, 1, 1), "1"),
        (6, "GBP", None, "3"), (7, None, day(8), "3"), (8, "EUR", None, "3"), (9, "EUR", day(9), None), (10, "XXX", day(9), "1"), (11, "USD", day(21), "0.05"),
    ]
    silver = spark.createDataFrame([(i, c, d, a and Decimal(a)) for i, c, d, a in rows], "id long, currency string, transaction_date date, amount decimal(18,2)")
    got = {r["id"]: (r["rate_date"], r["amount_gbp"]) for r in currency.amounts_in_pounds(silver, rates).collect()}
    assert got == {
        1: (None, None), 2: (day(3), Decimal("0.08")), 3: (day(3), Decimal("0.81")), 4: (day(8), Decimal("0.70")), 5: (day(8), Decimal("0.70")),
        6: (None, Decimal("3.00")), 7: (None, None), 8: (None, None), 9: (day(8), None), 10: (None, None), 11: (day(20), Decimal("0.03")),
    }
    none = currency.amounts_in_pounds(silver, rates.limit(0)).collect()
    assert len(none) == len(rows) and {r["id"] for r in none if r["amount_gbp"] is not None} == {6}


def test_rules_count_true_false_and_null_in_any_table(spark):
    people = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), (None, 3)], "name string, n int")
    rules = [Rule("a", "people", "name = 'a'"), Rule("big or b", "people", "n > 2 OR name = 'b'"), Rule("even", "numbers", "id % 2 = 0")]
    got = {r["rule"]: tuple(r)[1:] for r in rule_report(rules, {"people": people, "numbers": spark.range(5)}).collect()}
    assert got == {"a": ("people", 2, 1, 1), "big or b": ("people", 2, 2, 0), "even": ("numbers", 3, 2, 0)}
    assert [tuple(r) for r in rows_meeting(people, "n > 2 OR name = 'b'").collect()] == [("b", None), (None, 3)]
    assert rule_report(rules[:1], {"people": people.limit(0)}).collect()[0][2:] == (0, 0, 0)


def _prefix(spark) -> str:
    prefix = f"d_{run_token()}"
    for stage in layers.STAGES:
        ensure_schema(spark, f"{prefix}_{stage}")
    return prefix


def test_a_customer_can_change_appear_and_disappear_between_runs(spark):
    later = T0 + dt.timedelta(days=9)
    rows = [
        landed("1", "1"), landed("2", "1", type_="error", landed_at=later), landed("3", "2"), landed("3", "3", landed_at=later),
        landed("4", "4"), landed("5", "4", landed_at=later), landed("6", "5"), landed("6", "5", amount="-1", landed_at=later),
    ]
    got = {tuple(r) for r in risk.label_changes(spark.createDataFrame(rows, LANDED_SCHEMA), later).collect()}
    assert got == {(1, "Low", "High", 1, 2), (2, "Low", None, 1, None), (3, None, "Low", None, 1)}


@pytest.mark.parametrize("stop", [None, 0, 1, 2, 3, 4])
def test_erasure_is_finished_by_repeating_it(spark, monkeypatch, stop):
    rows = [
        landed("1", "7"), landed("01", "1", landed_at=T0 + dt.timedelta(1)), landed("2", "1"), landed("2", "1"), landed("3", "7 "),
        landed(None, "7"), landed(None, "1"), landed("x", None), landed("4", "7", amount="-3"), landed("5", "2", amount="-3"),
    ]
    prefix = _prefix(spark)
    layers.run_layers(spark, spark.createDataFrame(rows, LANDED_SCHEMA), prefix)
    orders = f"{prefix}_gold.orders"
    replace_table(spark.createDataFrame([(1, 7), (2, 1), (3, None)], "order_id long, customer_id long"), orders)
    erased = spark.createDataFrame([(7,), (7,), (None,), (99,)], "id long")

    def erase():
        return {r["table_name"]: tuple(r)[1:] for r in erasure.erase_customers(spark, prefix, erased, {orders: "customer_id"}).collect()}

    if stop is not None:
        with monkeypatch.context() as m:
            done = []

            def replace(df, name, *args):
                if len(done) == stop:  # as if the process were killed after writing, before the tables are switched
                    catalog.stage_table(df.sparkSession.table(name), name)
                    raise RuntimeError("stopped")
                done.append(name)
                return replace_table(df, name, *args)

            m.setattr(erasure, "replace_table", replace)
            with pytest.raises(RuntimeError, match="stopped"):
                erase()
    first = erase()
    left = {"bronze": 5, "silver": 1, "quarantine": 4, "gold": 1, "orders": 2}
    assert {t: n for t, (_, n) in first.items()} == left
    if stop is None:
        assert {t: n for t, (n, _) in first.items()} == {"bronze": 10, "silver": 3, "quarantine": 7, "gold": 2, "orders": 3}
    assert erase() == {t: (n, n) for t, n in left.items()}
    bronze = spark.table(f"{prefix}_bronze.transactions")
    again = risk.gold_customer_rows(clean_transactions(bronze))
    assert spark.table(f"{prefix}_gold.transactions").exceptAll(again).isEmpty()
    names = [t["tableName"] for s in layers.STAGES for t in spark.sql(f"SHOW TABLES IN {prefix}_{s}").collect() if not t["isTemporary"]]
    assert not [n for n in names if "__" in n]


def test_erasure_sends_only_keys_around(spark, monkeypatch):
    prefix, plans = _prefix(spark), {}
    rows = [landed("1", "7"), landed("1", "1"), landed("2", "1"), landed(None, "7")]
    layers.run_layers(spark, spark.createDataFrame(rows, LANDED_SCHEMA), prefix)

    def replace(df, name, *args):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return replace_table(df, name, *args)

    monkeypatch.setattr(erasure, "replace_table", replace)
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):  # as if there were too many keys to send
        erasure.erase_customers(spark, prefix, spark.createDataFrame([(7,)], "id long"), {})
    for table in ("bronze.transactions", "silver.transactions", "silver.transactions_quarantine"):
        whole_rows = plans[f"{prefix}_{table}"].split("BroadcastExchange")[0]
        assert "BroadcastHashJoin" in whole_rows and "Exchange" not in whole_rows and "SortMergeJoin" not in whole_rows
