"""Streaming ingestion of landed transactions into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.plans.layers import LANDED_FILE_NAME
from ledgerflow.session import session_conf
from ledgerflow.sources.catalog import table_exists

#: Partition column of tables that are written one micro-batch at a time.
BATCH = "_batch"


def with_batch_audit(landed: DataFrame, source_file: str = LANDED_FILE_NAME) -> DataFrame:
    """Audit columns for a stream: ``_ingested_at`` is the micro-batch's
    processing time, ``_source_file`` the landed file's literal name."""
    return landed.withColumns({"_ingested_at": F.current_timestamp(), "_source_file": F.lit(source_file)})


def start_to_table(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query appending ``stream`` to a catalog table through the
    exactly-once file sink, keeping progress in ``checkpoint``. With
    ``available_now`` it processes what has landed and stops."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).toTable(table)


def replace_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Store ``rows`` as the partition of micro-batch ``batch_id``. Storing a
    batch again replaces that partition and no other."""
    spark = rows.sparkSession
    rows = rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
    if not table_exists(spark, table):
        rows.limit(0).write.format("parquet").partitionBy(BATCH).saveAsTable(table)
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rows.write.mode("overwrite").insertInto(table)


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
