"""Hand-built edge cases for each operator, including the failing side of
every check."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import parse_amount, parse_iso_date, parse_whole_number, spend_tier, with_vat
from ledgerflow.operators import cleaning, quality, relational, reports
from ledgerflow.operators.cleaning import LANDED_COLUMNS
from ledgerflow.operators.risk import gold_customer_rows, risk_summary
from ledgerflow.plans import layers
from ledgerflow.session import run_token
from ledgerflow.sources.catalog import append_by_name, create_table_as, ensure_schema, replace_table
from ledgerflow.sources.csv import read_landed_csv
from tests.rows import CUSTOMER_SCHEMA, LANDED_SCHEMA, ORDER_SCHEMA, T0, customer, landed, order


def _one(df, col):
    return [r[col] for r in df.collect()]


def _report(df):
    return {r["check"]: (r["observed"], r["passed"]) for r in df.collect()}


@pytest.fixture()
def schema(spark):
    name = f"t_{run_token()}"
    ensure_schema(spark, name)
    return name


def test_spend_tier_boundaries(spark):
    df = spark.createDataFrame([(None,), ("-5",), ("99.99",), ("100",), ("999.99",), ("1000",)], "a string")
    out = df.select(spend_tier(F.col("a").cast("decimal(18,2)")).alias("t"))
    assert _one(out, "t") == ["low", "low", "low", "medium", "medium", "high"]


def test_vat_is_exact_and_null_safe(spark):
    df = spark.createDataFrame([(Decimal("10.01"),), (None,)], "a decimal(18,2)")
    out = df.select(with_vat("a").alias("v"))
    assert out.schema["v"].dataType.simpleString() == "decimal(21,3)"
    assert _one(out, "v") == [Decimal("12.012"), None]


def test_parsers_accept_one_form_only(spark):
    rows = [(" 0012 ",), ("12.5",), ("n/a",), ("",), (None,), ("\t7\t",), ("+3",)]
    df = spark.createDataFrame(rows, "v string")
    assert _one(df.select(parse_whole_number("v").alias("x")), "x") == [12, None, None, None, None, 7, 3]
    dates = spark.createDataFrame([("2025-01-05",), ("2025-1-5",), ("05/01/2025",), ("2025-02-30",), (" 2025-03-01\t",)], "v string")
    assert _one(dates.select(parse_iso_date("v").alias("x")), "x") == [
        dt.date(2025, 1, 5), None, None, None, dt.date(2025, 3, 1)]
    amounts = spark.createDataFrame(
        [("12.50",), (" 12.50",), ("£12.50",), ("1,234.56",), ("NaN",), ("-3",), (".5",), ("7.",), ("",)], "v string")
    assert _one(amounts.select(parse_amount("v").alias("x")), "x") == [
        Decimal("12.50"), Decimal("12.50"), None, None, None, Decimal("-3.00"), Decimal("0.50"), Decimal("7.00"), None]


def test_active_filter_is_exact(spark):
    df = spark.createDataFrame(
        [customer(1, status="active"), customer(2, status="Active"), customer(3, status=" active "), customer(4, status=None)],
        CUSTOMER_SCHEMA,
    )
    assert _one(relational.filter_equals(df, "status", "active"), "id") == [1]


def test_left_join_pads_and_multiplies(spark):
    c = spark.createDataFrame([customer(1), customer(2)], CUSTOMER_SCHEMA)
    o = spark.createDataFrame(
        [order(10, 2, "5.00"), order(11, 2, "6.00"), order(12, None, "1.00"), order(13, 99, "2.00")], ORDER_SCHEMA
    )
    out = relational.customers_with_orders(c, o)
    got = sorted((r["id"], r["order_id"]) for r in out.collect())
    assert got == [(1, None), (2, 10), (2, 11)]
    full = relational.join_customers_orders(c, o, "full")
    assert sorted((r["customer_id"] or 0, r["order_id"] or 0) for r in full.collect()) == [
        (0, 12), (1, 0), (2, 10), (2, 11), (99, 13)]
    right = relational.join_customers_orders(c, o, "right")
    assert sorted(r["order_id"] for r in right.collect()) == [10, 11, 12, 13]


def test_row_count_check_is_strict(spark):
    c = spark.createDataFrame([customer(1), customer(2)], CUSTOMER_SCHEMA)
    assert _report(quality.row_count_vs(c, c, "fewer", "<")) == {"fewer": (2, False)}
    assert _report(quality.row_count_vs(c.limit(1), c, "fewer", "<")) == {"fewer": (1, True)}


def test_column_checks(spark):
    df = spark.createDataFrame([("a", 1, "s", None)], "customer_name string, id int, status string, created_date date")
    expected = ["id", "customer_name", "status", "created_date"]
    assert _report(quality.columns_exact(df, expected)) == {"columns_exact": (4, False)}
    assert _report(quality.columns_required(df, expected)) == {"columns_required": (0, True)}
    assert _report(quality.columns_required(df.drop("id"), expected)) == {"columns_required": (1, False)}
    assert _report(quality.column_count(df, 4)) == {"column_count": (4, True)}
    assert _report(quality.column_count(df.drop("id"), 4)) == {"column_count": (3, False)}


def test_accepted_values_null_fails(spark):
    df = spark.createDataFrame([("high",), (None,), ("High",)], "t string")
    assert _report(quality.accepted_values(df, "t", ["high", "medium", "low"], "acc")) == {"acc": (2, False)}


def test_tables_equal_is_a_multiset_comparison(spark):
    a = spark.createDataFrame([("a",), ("a",), ("b",)], "v string")
    b = spark.createDataFrame([("a",), ("b",), ("b",)], "v string")
    assert _report(quality.tables_equal(a, b)) == {"tables_equal": (2, False)}
    assert _report(quality.tables_equal(a, a.orderBy("v"))) == {"tables_equal": (0, True)}
    c = spark.createDataFrame([("a",)], "w string")
    assert _report(quality.tables_equal(a, c))["tables_equal"][1] is False


def test_predicate_null_is_a_violation(spark):
    df = spark.createDataFrame([("active",), (None,)], "status string")
    assert _report(quality.no_violations(df, F.col("status") != "active", "p")) == {"p": (1, False)}
    assert _report(quality.no_violations(df, F.col("status") != "active", "p", null_violates=False)) == {"p": (0, True)}


def test_min_bound_fails_on_empty(spark):
    df = spark.createDataFrame([], "customer_count bigint")
    assert _report(quality.min_above(df, "customer_count", 0, "m")) == {"m": (0, False)}


def test_recomputed_is_null_safe(spark):
    df = spark.createDataFrame([(Decimal("10.00"), Decimal("12.000")), (None, None), (Decimal("1.00"), None)],
                               "t decimal(18,2), v decimal(21,3)")
    assert _report(quality.recomputed(df, F.col("v"), with_vat("t"), "vat")) == {"vat": (1, False)}


def test_enforce_names_failed_checks(spark):
    df = spark.createDataFrame([("x",)], "t string")
    report = quality.union_reports([quality.accepted_values(df, "t", ["y"], "first"), quality.not_empty(df, "second")])
    with pytest.raises(quality.CheckFailed, match="first"):
        quality.enforce(report)


def test_bronze_keeps_values_and_rejects_blank_prefix(spark):
    raw = spark.createDataFrame([landed("007", " 12 ", amount=" 12.50", type_="\tPURCHASE")], LANDED_SCHEMA)
    with pytest.raises(ValueError):
        layers.build_bronze(raw, "   ")
    prefix = f"p_{run_token()}"
    for stage in layers.STAGES:
        ensure_schema(spark, f"{prefix}_{stage}")
    out = layers.build_bronze(raw, f"  {prefix} ").collect()[0]
    assert (out["transaction_id"], out["customer_id"], out["amount"], out["transaction_type"]) == (
        "007", " 12 ", " 12.50", "\tPURCHASE")
    assert out["_source_file"] == "transactions.csv"


def test_bronze_empty_input_fails_check(spark):
    prefix = f"p_{run_token()}"
    for stage in layers.STAGES:
        ensure_schema(spark, f"{prefix}_{stage}")
    empty = spark.createDataFrame([], LANDED_SCHEMA)
    with pytest.raises(quality.CheckFailed):
        layers.build_bronze(empty, prefix)
    assert not spark.catalog.tableExists(f"{prefix}_bronze.transactions")


def test_cleaning_rules(spark):
    # Two versions of one id on one date, padded and tabbed text, and
    # unreadable amounts; all values are made up.
    rows = [
        landed("0001", "5", amount="NaN", type_=" Purchase ", channel="ONLINE", currency="gbp", landed_at=T0),
        landed("1", "5", amount="n/a", type_="\tpurchase", landed_at=T0 + dt.timedelta(days=1)),
        landed("2", "unknown", amount="1.00"),
        landed("3", "6", amount="-1.00"),
        landed(None, "6", amount="1.00"),
        landed("4", "6", amount="2.00", date="not-a-date", type_="  "),
        landed("5", "7", amount="3.00", date="2025-03-01", merchant="A"),
        landed("5", "7", amount="3.00", date="2025-03-01", merchant="B"),
    ]
    raw = spark.createDataFrame(rows, LANDED_SCHEMA)
    silver = {r["transaction_id"]: r for r in cleaning.clean_transactions(raw).collect()}
    assert sorted(silver) == [1, 4, 5]
    assert silver[1]["amount"] is None and silver[1]["amount_missing"] is True
    assert silver[1]["transaction_type"] == "purchase" and silver[1]["landed_at"] == T0 + dt.timedelta(days=1)
    assert silver[4]["transaction_type"] == "unknown" and silver[4]["transaction_date_missing"] is True
    assert silver[5]["merchant"] == "A"
    for parts in (1, 3, 7):
        again = {r["transaction_id"]: r for r in cleaning.clean_transactions(raw.repartition(parts)).collect()}
        assert again == silver


def test_gold_customer_with_no_amounts_is_high(spark):
    rows = [landed(str(i), "9", amount="n/a") for i in range(1, 4)] + [landed("10", "8", amount="5.005")]
    gold = {r["customer_id"]: r for r in gold_customer_rows(cleaning.clean_transactions(
        spark.createDataFrame(rows, LANDED_SCHEMA))).collect()}
    assert gold[9]["total_amount"] is None and gold[9]["avg_amount"] is None
    assert gold[9]["risk_profile"] == "High"
    assert gold[8]["avg_amount"] == Decimal("5.01")


def test_risk_thresholds_are_exact(spark):
    # 4 errors in 16 transactions is exactly 25%: High. 3 in 16 is 18.75%: Medium.
    def rows(cid, errors, n):
        return [landed(f"{cid}{i:03d}", str(cid), type_="error" if i < errors else "purchase") for i in range(n)]

    data = rows(1, 4, 16) + rows(2, 3, 16) + rows(3, 2, 16)
    gold = gold_customer_rows(cleaning.clean_transactions(spark.createDataFrame(data, LANDED_SCHEMA)))
    assert {r["customer_id"]: r["risk_profile"] for r in gold.collect()} == {1: "High", 2: "Medium", 3: "Low"}
    summary = {r["risk_profile"]: r["customer_count"] for r in risk_summary(gold).collect()}
    assert summary == {"High": 1, "Medium": 1, "Low": 1}


def test_failed_replace_keeps_previous_table(spark, schema):
    name = f"{schema}.orders"
    good = spark.createDataFrame([order(1, 1, "1.00"), order(2, 1, "2.00")], ORDER_SCHEMA)
    replace_table(good, name)
    replace_table(good, name)
    bad = good.withColumn("order_id", F.when(F.col("order_id") == 2, F.raise_error("boom")).otherwise(F.col("order_id")))
    with pytest.raises(Exception, match="boom"):
        replace_table(bad, name)
    assert sorted(_one(spark.table(name), "order_id")) == [1, 2]


def test_append_matches_by_name_and_ctas_refuses_existing(spark, schema):
    name = f"{schema}.appended"
    df = spark.createDataFrame([order(1, 1, "1.00")], ORDER_SCHEMA)
    append_by_name(df, name)
    out = append_by_name(df.select("total_amount", "order_date", "customer_id", "order_id"), name)
    assert out.columns == df.columns and out.count() == 2
    df.createOrReplaceTempView("ctas_src")
    create_table_as(spark, f"{schema}.copy", "SELECT * FROM ctas_src")
    with pytest.raises(Exception):
        create_table_as(spark, f"{schema}.copy", "SELECT * FROM ctas_src")
    spark.catalog.dropTempView("ctas_src")
    assert spark.table(f"{schema}.copy").count() == 1


def test_late_arrival_counts(spark):
    rows = [
        landed("1", "1", date="2025-03-01", landed_at=dt.datetime(2025, 3, 3, 23, 59)),
        landed("2", "1", date="2025-03-01", landed_at=dt.datetime(2025, 3, 4, 0, 0)),
        landed("3", "1", date="bad", landed_at=dt.datetime(2025, 3, 4, 0, 0)),
    ]
    out = reports.late_arrival_by_file(spark.createDataFrame(rows, LANDED_SCHEMA)).collect()[0]
    assert (out["row_count"], out["dated_rows"], out["late_rows"], out["max_delay_days"]) == (3, 2, 1, 3)


def test_header_only_csv_fails_the_bronze_check(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "empty.csv").write_text(",".join(LANDED_COLUMNS) + "\n")
    # A made-up landed file whose merchant holds a quoted comma and quote.
    (folder / "one.csv").write_text(
        ",".join(LANDED_COLUMNS) + "\n"
        + '007, 12 ,2025-03-01, 12.50,12:00:00,\tpurchase,"Shop, ""Best""",TRX1,online,GBP,'
        + "transactions_20250302.csv,2025-03-02T02:00:00\n"
    )
    rows = read_landed_csv(spark, str(folder / "one.csv")).collect()
    assert (rows[0]["transaction_id"], rows[0]["customer_id"], rows[0]["amount"]) == ("007", " 12 ", " 12.50")
    assert rows[0]["merchant"] == 'Shop, "Best"' and rows[0]["transaction_type"] == "\tpurchase"
    empty = read_landed_csv(spark, str(folder / "empty.csv"))
    prefix = f"p_{run_token()}"
    for stage in layers.STAGES:
        ensure_schema(spark, f"{prefix}_{stage}")
    with pytest.raises(quality.CheckFailed, match="not_empty:bronze"):
        layers.build_bronze(empty, prefix)
