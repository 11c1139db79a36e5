"""Connected components of a graph of links, for turning pairs into groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import cut


def _shape(links: DataFrame) -> tuple[int, int]:
    """A fingerprint of a set of links, to see when it stops changing."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the least node it is connected with.

    ``links`` has whole-number columns ``node`` and ``to``, in either order;
    the result has ``node`` and ``component``. Nodes without links don't appear.

    Links are bent towards smaller nodes until every group is a star around
    its least node. Each turn at first joins larger neighbours to a node's
    least neighbour, then smaller ones, which takes a number of turns that grows
    with the logarithm of the longest chain. Only links are shuffled.
    """
    links = cut(links.where("node <> to").select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to")).distinct())
    shape = None
    while shape != (shape := _shape(links)):
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        large = (
            both.join(least, "node").where("to > node")
            .select(F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct()
        )
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to"))
        links = cut(small.where("node <> to").distinct())
    return links.select("node", F.col("to").alias("component"))
