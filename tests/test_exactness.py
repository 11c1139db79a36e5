"""Values that are easily a little wrong: means, deviations, strict parsing and
column types. All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions.money import half_up_mean
from ledgerflow.functions.parse import parse_iso_date, parse_whole_number
from ledgerflow.operators.profiling import describe_column
from ledgerflow.operators.reports import tier_by_status


def test_means_are_rounded_once(spark):
    rows = [("12499.97", 100000, "0.12"), ("-0.05", 10, "-0.01"), ("0.05", 10, "0.01"), ("10.00", 3, "3.33"), ("1.00", 0, None), (None, 2, None)]
    df = spark.createDataFrame([(i, t, n) for i, (t, n, _) in enumerate(rows)], "i int, total string, n long")
    got = df.select("i", half_up_mean(F.col("total").cast("decimal(28,2)"), F.col("n")).alias("m")).orderBy("i").collect()
    assert [r.m for r in got] == [None if m is None else Decimal(m) for _, _, m in rows]


def test_deviation_of_large_close_values(spark):
    df = spark.createDataFrame([("1000000000.01",), ("1000000000.02",), ("1000000000.03",), (None,)], "v string")
    row = describe_column(df.select(F.col("v").cast("decimal(18,2)").alias("v")), "v").first()
    assert row["count"] == 3 and abs(row["stddev"] - 0.01) < 1e-6


def test_a_trailing_line_break_is_no_number_or_date(spark):
    df = spark.createDataFrame([("12\n", "2025-01-05\n"), ("12", "2025-01-05")], "n string, d string")
    got = df.select(parse_whole_number("n").alias("n"), parse_iso_date("d").alias("d")).collect()
    assert (got[0].n, got[0].d) == (None, None) and got[1].n == 12 and got[1].d is not None


def test_tier_totals_keep_their_type(spark):
    orders = spark.createDataFrame([(1, "low", Decimal("5.00"))], "customer_id long, spend_tier string, total_amount decimal(18,2)")
    out = tier_by_status(orders, spark.createDataFrame([(1, "active")], "id long, status string"))
    assert dict(out.dtypes)["total_amount"] == "decimal(28,2)"
