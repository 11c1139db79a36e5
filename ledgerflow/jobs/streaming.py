"""Incremental ingestion jobs over the landed transactions.

Each stream runs until it has processed everything landed (available-now
trigger) and is then started again from its checkpoint, which must add
nothing; the file loader is likewise run again with no new file."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.jobs import sqlparts
from ledgerflow.jobs.workspace import fresh_schema
from ledgerflow.plans.file_loads import FILE_KEY, load_new_files
from ledgerflow.session import state_root
from ledgerflow.sources import tables
from ledgerflow.streaming import bursts, daily_totals, dedup, ingest

# First valid arrival per transaction id, by the silver row rules.
_FIRST_ARRIVAL = f"""
WITH parsed AS (
  SELECT {sqlparts.whole_number('transaction_id')} AS transaction_id,
         {sqlparts.whole_number('customer_id')} AS customer_id,
         {sqlparts.iso_date('transaction_date')} AS transaction_date,
         {sqlparts.amount('amount')} AS amount,
         NULLIF(lower({sqlparts.strip('transaction_type')}), '') AS transaction_type,
         NULLIF(lower({sqlparts.strip('channel')}), '') AS channel,
         NULLIF(upper({sqlparts.strip('currency')}), '') AS currency,
         NULLIF({sqlparts.strip('merchant')}, '') AS merchant,
         landed_at
  FROM txn_raw),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY transaction_id
           ORDER BY landed_at ASC NULLS LAST, transaction_date DESC NULLS LAST, amount DESC NULLS LAST,
                    customer_id ASC NULLS LAST, transaction_type ASC NULLS LAST, channel ASC NULLS LAST,
                    currency ASC NULLS LAST, merchant ASC NULLS LAST) AS rn
  FROM parsed
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND (amount IS NULL OR amount >= 0))
SELECT transaction_id, customer_id, transaction_date, amount,
       coalesce(transaction_type, 'unknown') AS transaction_type, channel, currency, merchant, landed_at,
       amount IS NULL AS amount_missing, transaction_date IS NULL AS transaction_date_missing
FROM ranked WHERE rn = 1"""

STREAM_DEDUP_TRANSACTIONS_SQL = _FIRST_ARRIVAL
STREAM_DAILY_TYPE_TOTALS_SQL = f"""
WITH first_rows AS ({_FIRST_ARRIVAL})
SELECT transaction_date, transaction_type, count(*) AS txn_count, count(amount) AS valued_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM first_rows
WHERE transaction_date IS NOT NULL AND landed_at < CAST(transaction_date + 3 AS TIMESTAMP)
GROUP BY ALL"""
STREAM_FAILURE_BURSTS_SQL = f"""
WITH failures AS (
  SELECT customer_id, transaction_date FROM ({_FIRST_ARRIVAL})
  WHERE transaction_type = 'error' AND landed_at < CAST(transaction_date + 3 AS TIMESTAMP)),
marked AS (
  SELECT *, transaction_date - lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) > 7 AS apart FROM failures),
runs AS (
  SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS run FROM marked)
SELECT customer_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date, count(*) AS failed_count
FROM runs GROUP BY customer_id, run HAVING count(*) >= 3"""


def _checkpoint(spark: SparkSession, schema: str, name: str) -> str:
    return f"{state_root(spark)}/ledgerflow-streams/{schema}/{name}"


def _run_twice(start: Callable[[], StreamingQuery]) -> None:
    for _ in range(2):
        ingest.drain(start())


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream txn_raw into a bronze table with audit columns; return it."""
    schema = fresh_schema(spark, "stream")
    table, checkpoint = f"{schema}.transactions", _checkpoint(spark, schema, "bronze")
    landed = ingest.with_batch_audit(tables.stream_input(spark, data_dir, "txn_raw"))
    _run_twice(lambda: ingest.start_to_table(landed, table, checkpoint))
    return spark.table(table)


def stream_dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream txn_raw through first-arrival deduplication; return the rows stored."""
    schema = fresh_schema(spark, "dedup")
    table, checkpoint = f"{schema}.first_arrivals", _checkpoint(spark, schema, "dedup")
    landed = tables.stream_input(spark, data_dir, "txn_raw")
    _run_twice(lambda: dedup.start_first_arrivals(landed, table, checkpoint))
    return spark.table(table).drop(ingest.BATCH)


def stream_daily_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream txn_raw through first-arrival deduplication into daily totals
    per type, late rows set aside; return the total of every (date, type)."""
    schema = fresh_schema(spark, "daily")
    table, totals = f"{schema}.first_arrivals", f"{schema}.daily_totals"
    checkpoint = _checkpoint(spark, schema, "daily")
    landed = tables.stream_input(spark, data_dir, "txn_raw")
    _run_twice(lambda: dedup.start_first_arrivals(landed, table, checkpoint, totals))
    return daily_totals.current_totals(spark.table(totals))


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream txn_raw through first-arrival deduplication and report customers
    whose payments fail repeatedly within days; return all bursts found."""
    schema = fresh_schema(spark, "bursts")
    table, failures, reports = (f"{schema}.{name}" for name in ("first_arrivals", "daily_failures", "burst_reports"))
    checkpoint = _checkpoint(spark, schema, "bursts")
    landed = tables.stream_input(spark, data_dir, "txn_raw")
    _run_twice(lambda: bursts.start_failure_bursts(landed, table, failures, reports, checkpoint))
    return bursts.failure_bursts(spark.table(failures))


def bronze_incremental_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed files into bronze over three runs: after the first half of
    the files (by landing day) has arrived, after all have, and once more
    with nothing new. Returns bronze in landed column order."""
    landed = tables.txn_raw(spark, data_dir)
    bronze = f"{fresh_schema(spark, 'files')}.transactions"
    names = [r[FILE_KEY] for r in landed.select(FILE_KEY).distinct().orderBy(FILE_KEY).collect()]
    half = names[len(names) // 2] if names else ""
    load_new_files(landed.filter(landed[FILE_KEY] < half), bronze)
    load_new_files(landed, bronze)
    load_new_files(landed, bronze)
    return spark.table(bronze).select(*landed.columns, "_ingested_at", "_source_file")
