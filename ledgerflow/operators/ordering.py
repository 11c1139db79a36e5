"""Keeping one row per key under a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank_in_key"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of every key group under ``order``.

    Written as ``row_number() == 1`` so Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: each map task keeps only its best
    row per key, so a key holding a third of all rows still ships at most one
    row per map task. Give a total order (break every tie) and the result does
    not depend on row order or partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)
