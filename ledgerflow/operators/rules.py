"""Data rules kept as SQL condition text, such as a team writes in a config file."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    name: str
    table: str
    condition: str


def rows_meeting(df: DataFrame, condition: str) -> DataFrame:
    """The whole rows for which a SQL condition is true, such as
    ``"status = 'active' AND created_date >= DATE '2020-01-01'"``. Simple
    comparisons reach the scan as pushed filters."""
    return df.where(F.expr(condition))


def rule_report(rules: Iterable[Rule], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that meet, break and leave open each rule: those for which
    its condition is true, false and null.

    One row per rule: rule, table_name, met_count, broken_count, open_count. All
    rules of a table are counted in one scan of the columns they name. A rule
    on a table that isn't in ``tables`` is an error, and so is a condition that
    Spark can't read.
    """
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        by_table.setdefault(rule.table, []).append(rule)
    if not by_table:
        raise ValueError("no rules given")
    reports = []
    for table, own in by_table.items():
        counts = [
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(table).alias("table_name"),
                F.count_if(F.expr(rule.condition)).alias("met_count"),
                F.count_if(~F.expr(rule.condition)).alias("broken_count"),
                F.count_if(F.expr(rule.condition).isNull()).alias("open_count"),
            )
            for rule in own
        ]
        reports.append(tables[table].agg(F.array(*counts).alias("counts")).select(F.inline("counts")))
    return reduce(DataFrame.unionByName, reports)
