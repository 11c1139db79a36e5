"""Landed input tables, stored as Parquet files named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables this library reads: raw transactions as landed, the customer master,
# customer orders, the catalogue of canonical transaction types, and exchange rates.
INPUT_TABLES = ("txn_raw", "customers", "customer_orders", "txn_types", "fx_rates")


def input_path(data_dir: str, name: str) -> str:
    """Where an input table's Parquet data lies under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir``; Parquet gives column pruning and
    filter pushdown into the scan."""
    return spark.read.parquet(input_path(data_dir, name))


def stream_input(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """Read one input table as a stream that picks up files as they land, at
    most ``files_per_batch`` in one micro-batch. The table may be a single file
    or a folder of files."""
    stream = spark.readStream.schema(read_input(spark, data_dir, name).schema).option("maxFilesPerTrigger", files_per_batch)
    path = input_path(data_dir, name)
    # Spark streams from a single file only if it is named by a pattern; this one matches nothing else.
    return stream.parquet(f"{path[:-1]}[{path[-1]}]")


def txn_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions as landed: every field text, plus the landing file and time."""
    return read_input(spark, data_dir, "txn_raw")


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer master as exported, with repeated and versioned rows."""
    return read_input(spark, data_dir, "customers")


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders placed by customers."""
    return read_input(spark, data_dir, "customer_orders")


def txn_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue of canonical transaction types."""
    return read_input(spark, data_dir, "txn_types")


def fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published exchange rates to pounds, corrections included."""
    return read_input(spark, data_dir, "fx_rates")
