"""Hand-built cases for imputation, profiling and reports. All values are
made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerflow.operators import cleaning, profiling, reports
from ledgerflow.operators.risk import gold_customer_rows
from tests.rows import LANDED_SCHEMA, landed


def test_impute_uses_the_mode_with_alphabetical_ties(spark):
    rows = [landed(str(i), "1", currency=c, channel=None, type_=None)
            for i, c in enumerate(["usd", " EUR", "USD", "eur", None])]
    tidy = cleaning.standardise_text(spark.createDataFrame(rows, LANDED_SCHEMA))
    out = cleaning.impute_missing(tidy, {"transaction_type": "unknown", "channel": "unknown"}, ["currency"])
    got = sorted((r["transaction_id"], r["currency"], r["channel"], r["transaction_type"]) for r in out.collect())
    assert [g[1] for g in got] == ["USD", "EUR", "USD", "EUR", "EUR"]
    assert {g[2] for g in got} == {"unknown"} and {g[3] for g in got} == {"unknown"}
    none = cleaning.impute_missing(tidy.filter("currency IS NULL"), modes=["currency"])
    assert [r["currency"] for r in none.collect()] == [None]


def test_profiles_count_each_defect(spark):
    rows = [
        landed("1", "1", amount=" 12.50", type_=" purchase"),
        landed("1", "1", amount=" 12.50", type_=" purchase"),
        landed("0001", "x", amount="NaN", type_="PURCHASE"),
        landed("2", None, amount="-3.00", type_="  "),
        landed(None, "2", amount="0", type_=None),
        landed("abc", "2", amount="£1", type_="\tpurchase"),
    ]
    df = spark.createDataFrame(rows, LANDED_SCHEMA)
    dup = profiling.profile_duplicates(df).first().asDict()
    assert dup == {"total_rows": 6, "distinct_rows": 5, "duplicate_rows": 1, "id_rows": 4,
                   "distinct_ids": 2, "repeated_ids": 1, "surplus_id_rows": 2}
    nulls = {r["column_name"]: r for r in profiling.profile_nulls(df).collect()}
    assert (nulls["transaction_type"]["null_count"], nulls["transaction_type"]["blank_count"]) == (1, 1)
    assert nulls["landed_at"]["blank_count"] == 0 and nulls["customer_id"]["null_share"] == 1 / 6
    numeric = profiling.profile_numeric(df).first().asDict()
    assert numeric == {"readable": 4, "min_amount": Decimal("-3.00"), "max_amount": Decimal("12.50"),
                       "negative": 1, "zero": 1, "non_finite_text": 1, "unreadable": 1}
    strings = {r["column_name"]: r for r in profiling.profile_strings(df).collect()}
    t = strings["transaction_type"]
    assert (t["padded"], t["blank"], t["distinct_raw"], t["distinct_folded"]) == (4, 1, 4, 1)
    types = {r["column_name"]: (r["non_null"], r["failed_cast"]) for r in profiling.profile_types(df).collect()}
    assert types["transaction_id"] == (5, 1) and types["customer_id"] == (5, 1) and types["amount"] == (6, 2)


def test_top_customers_break_ties_by_smaller_id(spark):
    rows = [landed(f"{c}{i}", str(c), amount=a) for c, a in [(7, "5.00"), (3, "5.00"), (9, "6.00")] for i in range(2)]
    gold = gold_customer_rows(cleaning.clean_transactions(spark.createDataFrame(rows, LANDED_SCHEMA)))
    top = [(r["spend_rank"], r["customer_id"]) for r in reports.top_customers(gold, n=2).orderBy("spend_rank").collect()]
    assert top == [(1, 9), (2, 3)]


def test_merchant_keys_merge_case_and_spacing(spark):
    rows = [landed("1", "1", merchant="Café  Royal"), landed("2", "2", merchant=" CAFÉ ROYAL"), landed("3", "2", merchant="  ")]
    out = reports.merchant_totals(cleaning.clean_transactions(spark.createDataFrame(rows, LANDED_SCHEMA))).collect()
    assert [(r["merchant_key"], r["txn_count"], r["customer_count"]) for r in out] == [("café royal", 2, 2)]


def test_copies_are_told_by_all_values_and_nulls(spark):
    rows = [("a", None, 0.0, [None, 1]), ("a", None, -0.0, [None, 1]), (None, "a", 0.0, [None, 1]), ("a", None, 0.0, [1, None]), ("a", "", 0.0, None)]
    df = spark.createDataFrame(rows, "transaction_id string, b string, c double, d array<int>")
    dup = profiling.profile_duplicates(df).first()
    assert (dup["total_rows"], dup["distinct_rows"], dup["duplicate_rows"]) == (5, 4, 1)


def test_copies_are_counted_without_grouping_texts(spark):
    """Texts held while grouping would take as much memory as the rows themselves."""
    df = spark.createDataFrame([("1", "text")], "transaction_id string, note string")
    plan = profiling.profile_duplicates(df)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and "note" in line.split("]")[0]]
