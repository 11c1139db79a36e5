"""Streaming first-arrival deduplication of transactions.

Rows are parsed and filtered by the silver rules as they stream in. Each
micro-batch keeps one row per transaction id, the earliest landed, and drops
the ids that earlier batches stored. What is left becomes the batch's own
partition of the output table. A batch repeated after a stop sees the same
earlier batches and replaces only its own partition, so restarts neither lose
an id nor store it twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.cleaning import finish_silver, silver_candidates, silver_order
from ledgerflow.operators.ordering import first_per_key
from ledgerflow.sources.catalog import table_exists
from ledgerflow.streaming.daily_totals import partial_totals
from ledgerflow.streaming.ingest import BATCH, replace_batch


def first_arrivals(landed: DataFrame) -> DataFrame:
    """Silver rows of one batch: the first valid arrival of each transaction
    id, rows that landed together ranked as silver ranks them."""
    order = [F.col("landed_at").asc_nulls_last(), *silver_order()[1:]]
    return finish_silver(first_per_key(silver_candidates(landed), ["transaction_id"], order))


def start_first_arrivals(
    landed: DataFrame,
    table: str,
    checkpoint: str,
    totals: str | None = None,
    available_now: bool = True,
    then: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start a query storing the first arrivals of the stream ``landed`` in
    ``table`` and, if ``totals`` names a table, their partial daily totals
    there. Both tables belong to ``checkpoint``: a new one needs new tables.
    ``then`` is called with the rows that each micro-batch stored and its
    number; it is called again if the batch is repeated after a stop.

    The size of a micro-batch is set on the source (``maxFilesPerTrigger``).
    """
    spark = landed.sparkSession

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = first_arrivals(batch)
        if table_exists(spark, table):
            seen = spark.table(table).filter(F.col(BATCH) < batch_id).select("transaction_id")
            rows = rows.join(seen, "transaction_id", "left_anti")
        replace_batch(rows, table, batch_id)
        spark.catalog.refreshTable(table)
        if totals:
            stored = spark.table(table).filter(F.col(BATCH) == batch_id)
            replace_batch(partial_totals(stored), totals, batch_id)
            spark.catalog.refreshTable(totals)
        if then:
            then(spark.table(table).filter(F.col(BATCH) == batch_id).drop(BATCH), batch_id)

    writer = landed.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
