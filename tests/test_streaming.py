"""Streams and incremental loads over small landing folders built by the
tests: nothing is lost or doubled across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerflow.jobs import streaming
from ledgerflow.operators.cleaning import LANDED_COLUMNS
from ledgerflow.plans.file_loads import load_log_name, load_new_files
from ledgerflow.session import run_token
from ledgerflow.sources import tables
from ledgerflow.sources.catalog import ensure_schema
from ledgerflow.streaming import bursts, daily_totals, dedup, ingest
from tests.rows import LANDED_SCHEMA, landed


def _land(folder: str, name: str, rows: list[tuple]) -> None:
    """Write one landed file of made-up transactions."""
    cols = list(zip(*rows)) if rows else [[] for _ in LANDED_COLUMNS]
    arrays = [
        pa.array(list(v), type=pa.timestamp("us") if c == "landed_at" else pa.string())
        for c, v in zip(LANDED_COLUMNS, cols)
    ]
    pq.write_table(pa.Table.from_arrays(arrays, names=LANDED_COLUMNS), os.path.join(folder, name))


@pytest.fixture()
def place(spark):
    root = tempfile.mkdtemp(prefix="ledgerflow-stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    schema = f"s_{run_token()}"
    ensure_schema(spark, schema)
    return landing, os.path.join(root, "checkpoints"), schema


def _stream(spark, landing):
    return spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)


def _day(d, h=2):
    return dt.datetime(2025, 3, d, h, 0, 0)


def test_bronze_stream_is_exactly_once_across_restarts(spark, place):
    landing, checkpoints, schema = place
    table = f"{schema}.bronze"
    _land(landing, "f1.parquet", [landed("1", "1", landed_at=_day(2)), landed("1", "1", landed_at=_day(2))])
    _land(landing, "f2.parquet", [landed("2", "1", landed_at=_day(3))])
    ingest.drain(ingest.start_to_table(ingest.with_batch_audit(_stream(spark, landing)), table, checkpoints))
    ingest.drain(ingest.start_to_table(ingest.with_batch_audit(_stream(spark, landing)), table, checkpoints))
    assert spark.table(table).count() == 3
    _land(landing, "f3.parquet", [landed("3", "1", landed_at=_day(4))])
    ingest.drain(ingest.start_to_table(ingest.with_batch_audit(_stream(spark, landing)), table, checkpoints))
    out = spark.table(table)
    assert sorted(r["transaction_id"] for r in out.collect()) == ["1", "1", "2", "3"]
    assert out.select("_ingested_at").distinct().count() >= 2


@pytest.mark.parametrize("job", [streaming.bronze_stream_ingest, streaming.stream_dedup_transactions, streaming.stream_daily_type_totals])
def test_streams_read_a_table_of_one_file_or_of_many(spark, small_dir, tmp_path, job):
    rows = tables.txn_raw(spark, small_dir)
    rows.repartition(3).write.parquet(f"{tmp_path}/txn_raw.parquet")
    _land(str(tmp_path), "txn_raw.parquets", [landed("1", "1")])  # another table
    one, many = (job(spark, d).drop("_ingested_at") for d in (small_dir, str(tmp_path)))
    assert one.count() > 0
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_dedup_emits_first_arrival_once(spark, place):
    landing, checkpoints, schema = place
    table = f"{schema}.first"
    _land(landing, "f1.parquet", [
        landed("1", "1", amount="5.00", landed_at=_day(2)),
        landed("1", "1", amount="9.00", landed_at=_day(2)),
        landed("2", "1", amount="-1.00", landed_at=_day(2)),
    ])
    _land(landing, "f2.parquet", [landed("0001", "1", amount="7.00", landed_at=_day(3)), landed("2", "1", amount="2.00", landed_at=_day(3))])
    for _ in range(2):
        ingest.drain(dedup.start_first_arrivals(_stream(spark, landing), table, checkpoints))
    _land(landing, "f3.parquet", [landed("2", "1", amount="3.00", landed_at=_day(4))])
    ingest.drain(dedup.start_first_arrivals(_stream(spark, landing), table, checkpoints))
    got = {r["transaction_id"]: r["amount"] for r in spark.table(table).collect()}
    # Equal landing times rank by the silver order (larger amount first); the
    # negative amount is invalid, so id 2's first valid arrival is in f2.
    assert got == {1: Decimal("9.00"), 2: Decimal("2.00")}


def test_daily_totals_count_every_row_once_or_as_late(spark, place):
    landing, checkpoints, schema = place
    first, totals = f"{schema}.first", f"{schema}.totals"
    files = [
        [
            landed("1", "1", date="2025-03-01", amount="1.00", landed_at=_day(2)),
            landed("2", "1", date="2025-03-01", amount="n/a", landed_at=_day(3)),
        ],
        [
            landed("3", "1", date="2025-03-01", amount="4.00", landed_at=_day(4)),
            landed("4", "1", date="2025-03-02", amount="2.00", landed_at=_day(4)),
        ],
        [landed("5", "1", date="2025-03-09", amount="1.00", landed_at=_day(10))],
        # Delivered after newer rows, for days closed by now: on time by their
        # landing time, except for the last one. Id 1 was counted before.
        [
            landed("6", "1", date="2025-03-01", amount="8.00", landed_at=_day(2)),
            landed("7", "1", date="2025-03-02", amount="3.00", landed_at=_day(3)),
            landed("1", "1", date="2025-03-01", amount="9.00", landed_at=_day(3)),
            landed("8", "1", date="2025-03-02", amount="5.00", landed_at=_day(5)),
        ],
    ]
    for i, rows in enumerate(files):
        _land(landing, f"f{i}.parquet", rows)
        for _ in range(2):  # the second start finds nothing new
            ingest.drain(dedup.start_first_arrivals(_stream(spark, landing), first, checkpoints, totals))
    stored = spark.table(totals)
    got = {str(r["transaction_date"]): (r["txn_count"], r["valued_count"], r["total_amount"])
           for r in daily_totals.current_totals(stored).collect()}
    assert got == {
        "2025-03-01": (3, 2, Decimal("9.00")),
        "2025-03-02": (2, 2, Decimal("5.00")),
        "2025-03-09": (1, 1, Decimal("1.00")),
    }
    late = {str(r["transaction_date"]): r["late_count"] for r in daily_totals.late_counts(stored).collect()}
    assert late == {"2025-03-01": 1, "2025-03-02": 1}
    assert {str(r[0]) for r in daily_totals.closed_days(stored).collect()} == {"2025-03-01", "2025-03-02"}


def test_a_repeated_batch_replaces_only_itself(spark, place):
    table = f"{place[2]}.batches"
    for batch, ids in ((0, [1, 2]), (1, [3]), (1, [3]), (0, [1, 2])):
        ingest.replace_batch(spark.createDataFrame([(i,) for i in ids], "id long"), table, batch)
    assert sorted((r["id"], r[ingest.BATCH]) for r in spark.table(table).collect()) == [(1, 0), (2, 0), (3, 1)]


def test_file_loads_are_exactly_once(spark):
    schema = f"s_{run_token()}"
    ensure_schema(spark, schema)
    bronze = f"{schema}.bronze"
    rows = [
        landed("1", "1", source_file="a.csv", landed_at=_day(2)),
        landed("1", "1", source_file="a.csv", landed_at=_day(2)),
        landed("2", "1", source_file="b.csv", landed_at=_day(3)),
    ]
    df = spark.createDataFrame(rows, LANDED_SCHEMA)
    assert load_new_files(df.filter("source_file = 'a.csv'"), bronze) == 1
    assert load_new_files(df, bronze) == 1
    assert load_new_files(df, bronze) == 0
    # A run that stopped after writing but before logging is simply repeated.
    spark.sql(f"DROP TABLE {load_log_name(bronze)}")
    assert load_new_files(df, bronze) == 2
    out = spark.table(bronze)
    assert out.count() == 3
    assert out.drop("_ingested_at", "_source_file").select(*df.columns).exceptAll(df).count() == 0


def _bursts_by_hand(rows):
    """Runs of failures at most seven days apart, three or more in each."""
    found = []
    for customer in {r[0] for r in rows}:
        run = []
        for day in [*sorted(d for c, d in rows if c == customer), None]:
            if run and (day is None or (day - run[-1]).days > 7):
                if len(run) >= 3:
                    found.append((customer, run[0], run[-1], len(run)))
                run = []
            run.append(day)
    return sorted(found)


def test_bursts_are_reported_while_running_and_do_not_depend_on_batches(spark, place):
    landing, checkpoints, schema = place
    table, failures, reports = (f"{schema}.{name}" for name in ("arrivals", "failures", "reports"))
    rng, rows, expected = random.Random(3), [], []
    for i in range(240):  # made-up failures, one in eight of them late
        customer, day, late = rng.randrange(6), dt.date(2025, 1, 1) + dt.timedelta(days=rng.randrange(150)), i % 8 == 0
        landed_at = dt.datetime.combine(day, dt.time(0)) + (dt.timedelta(days=3) if late else dt.timedelta(days=3, microseconds=-1))
        rows.append(landed(str(i), str(customer), str(day), type_="error", landed_at=landed_at))
        expected += [] if late else [(customer, day)]
    rng.shuffle(rows)

    def run():
        ingest.drain(bursts.start_failure_bursts(_stream(spark, landing), table, failures, reports, checkpoints))
        return sorted(tuple(r) for r in bursts.failure_bursts(spark.table(failures)).select("customer_id", "first_date", "last_date", "failed_count").collect())

    _land(landing, "f1.parquet", rows[:100])
    _land(landing, "f2.parquet", [*rows[100:180], *rows[:20]])
    first = run()
    reported = {tuple(r) for r in spark.table(reports).select("customer_id", "first_date", "last_date", "failed_count").collect()}
    assert first and set(first) <= reported
    _land(landing, "f3.parquet", rows[180:])
    assert run() == _bursts_by_hand(expected)
    assert run() == _bursts_by_hand(expected)
