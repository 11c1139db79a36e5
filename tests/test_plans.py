"""Physical plans: filters and column pruning reach the scan, heavy steps
stay in the JVM, and one-row-per-key work prunes before the shuffle."""

from __future__ import annotations

from ledgerflow.jobs.exercises import active_only
from ledgerflow.operators import cleaning, relational
from ledgerflow.operators.risk import gold_customer_rows, risk_summary
from ledgerflow.session import session_conf
from ledgerflow.sources import tables
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_equality_filter_is_pushed_to_the_scan(spark):
    plan = _plan(active_only(tables.customers(spark, data_dir("sf0.001"))))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,active)]" in plan


def test_projection_prunes_scan_columns(spark):
    orders = tables.customer_orders(spark, data_dir("sf0.001"))
    plan = _plan(relational.min_amount(orders))
    assert "ReadSchema: struct<total_amount:decimal(18,2)>" in plan


def test_summary_plan_has_no_python_and_prunes_before_shuffle(spark):
    landed = tables.txn_raw(spark, data_dir("sf0.001"))
    plan = _plan(risk_summary(gold_customer_rows(cleaning.clean_transactions(landed))))
    assert "Python" not in plan and "ArrowEval" not in plan
    # The one-row-per-id step limits each map task to its best row per id.
    assert "WindowGroupLimit" in plan and "Partial" in plan
    # Only the columns cleaning needs are read.
    assert "reference" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_aggregates_combine_map_side(spark):
    landed = tables.txn_raw(spark, data_dir("sf0.001"))
    plan = _plan(gold_customer_rows(cleaning.clean_transactions(landed)))
    assert "partial_count" in plan and "partial_sum" in plan


def test_outer_join_is_built_from_inner_and_anti_joins(spark):
    c = tables.customers(spark, data_dir("sf0.001"))
    o = tables.customer_orders(spark, data_dir("sf0.001"))
    logical = relational.customers_with_orders(c, o)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftOuter" not in logical and "LeftAnti" in logical and "Inner" in logical


def test_landed_rows_are_set_aside_without_being_shuffled(spark):
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = _plan(cleaning.quarantine_rows(tables.txn_raw(spark, data_dir("sf0.001"))))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_superseded_rows_are_found_anywhere_in_large_files(spark, tmp_path):
    """Made-up rows in two files of 35,000; the first thousand are landed again at the end."""
    values = {name: "'1'" for name in cleaning.LANDED_COLUMNS} | {
        "transaction_id": "string(id % 69000)", "reference": "string(id)",
        "landed_at": "timestamp_ntz'2025-03-02' + make_dt_interval(0, 0, 0, id div 69000)",
    }
    spark.range(0, 70000, 1, 2).selectExpr(*[f"{v} AS {name}" for name, v in values.items()]).write.parquet(f"{tmp_path}/landed")
    found = cleaning.quarantine_rows(spark.read.parquet(f"{tmp_path}/landed")).collect()
    assert sorted(int(r["reference"]) for r in found) == list(range(1000))
    assert {r["reject_reason"] for r in found} == {"superseded"}
