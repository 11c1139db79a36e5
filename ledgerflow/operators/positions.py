"""Rows of file-backed tables, told apart by where they stand.

Which rows something applies to can be found from a few columns. One bit per row
then takes the answer to the tasks that read whole rows (20 MB for 160 million
rows), so these are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION = ["__file", "__row"]


def position() -> list[Column]:
    """A row's file and its number there; for tables of Parquet files."""
    return [F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")]


def not_at(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """``rows`` that stand at none of ``positions``; both have a ``position``."""
    block, bit = F.bitmap_bucket_number(F.col("__row") + 1).alias("__block"), F.bitmap_bit_position(F.col("__row") + 1)
    bits = positions.groupBy("__file", block).agg(F.bitmap_construct_agg(bit).alias("__bits"), F.max(bit).alias("__last"))
    bits = bits.select("__file", "__block", F.substring("__bits", F.lit(1), (F.col("__last") / 8).cast("int") + 1).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return rows.withColumn("__block", block).join(F.broadcast(bits), ["__file", "__block"], "left").where(~found).select(*rows.columns)
