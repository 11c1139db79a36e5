"""Nearest vectors by inner product, with vantage-point trees.

Vectors are dealt into shards, and queries into blocks; one task searches one
shard for one block. Each shard has a tree: every node picks a vantage point and
splits the other vectors into a near and a far half. By the triangle
inequality, a half can be skipped if the border is further from the query than
its current worst match. ``relax`` scales that distance: below 1, halves are
skipped that might hold a match; 1 gives exact results.

A largest inner product becomes a least distance once every vector is given one
more component that makes all of a shard equally long.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import cut
from ledgerflow.sources.tables import read_input

#: Vectors in a shard, queries in a block, and vectors in a leaf of a tree.
SHARD, BLOCK, LEAF = 5_000, 2_000, 250
RELAX = 0.9


@dataclass
class Node:
    """A leaf has ``rows``; an inner node has a vantage point, the distance of
    the border between its halves, and the halves."""

    rows: np.ndarray | None = None
    point: np.ndarray | None = None
    border: float = 0.0
    near: Node | None = None
    far: Node | None = None


class VantageTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        square = (vectors**2).sum(1)
        self.longest = square.max()
        self.points = np.c_[vectors, np.sqrt(np.maximum(self.longest - square, 0))]
        self.root = self._split(np.arange(len(ids)))

    def _split(self, rows: np.ndarray) -> Node:
        if len(rows) <= LEAF:
            return Node(rows=rows)
        start = self.points[rows[0]]
        point = self.points[rows[((self.points[rows] - start) ** 2).sum(1).argmax()]]
        away = np.sqrt(((self.points[rows] - point) ** 2).sum(1))
        order, half = np.argsort(away, kind="stable"), len(rows) // 2
        return Node(None, point, away[order[half]], self._split(rows[order[:half]]), self._split(rows[order[half:]]))

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and inner products of the best ``k`` for each query,
        without vectors that have the query's own id; -1 where there are none."""
        found = np.full((len(queries), k), -1)
        score = np.full((len(queries), k), -np.inf)
        points = np.c_[queries, np.zeros(len(queries))]
        reach = (queries**2).sum(1) + self.longest

        def visit(node: Node, some: np.ndarray) -> None:
            if not len(some):
                return
            if node.rows is not None:
                new = queries[some] @ self.vectors[node.rows].T
                new[own[some][:, None] == self.ids[node.rows]] = -np.inf
                # Products of equal vectors may differ in the last digits here.
                better = (new >= score[some, -1:] - 1e-9 * reach[some, None]).any(1)
                some, new = some[better], new[better]
                rows = np.concatenate([found[some], np.broadcast_to(node.rows, new.shape)], 1)
                scores = np.concatenate([score[some], new], 1)
                scores[:, k:] = np.where(np.isfinite(new), (queries[some][:, None] * self.vectors[node.rows]).sum(2), new) if len(some) else new
                best = np.lexsort((self.ids[rows], -scores))[:, :k]
                found[some], score[some] = np.take_along_axis(rows, best, 1), np.take_along_axis(scores, best, 1)
                return
            away = np.sqrt(((points[some] - node.point) ** 2).sum(1))
            inside = away < node.border
            for first, second, here in ((node.near, node.far, inside), (node.far, node.near, ~inside)):
                mine, gap = some[here], np.abs(away - node.border)[here]
                visit(first, mine)
                worst = np.sqrt(np.maximum(reach[mine] - 2 * score[mine, -1], 0))
                visit(second, mine[gap <= relax * worst + 1e-9])

        visit(self.root, np.arange(len(queries)))
        return np.where(np.isfinite(score), found, -1), score


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = RELAX) -> DataFrame:
    """For each query, the ``k`` vectors with the largest inner product.

    Both tables have vec_id and embedding. Returns query_id, rank (from 1),
    vec_id and score, ties to the smaller vec_id; a query with fewer other
    vectors gets them all. Vectors that are null, zero, or have null or
    non-finite components take no part, nor do rows without vec_id. Vectors are
    compared with those of the same length only.
    """
    parts = F.col("embedding").cast("array<double>")
    sound = F.forall(parts, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & F.exists(parts, lambda x: x != 0)

    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long"), parts.alias("embedding"), F.size(parts).alias("width")).where(sound & F.col("vec_id").isNotNull())

    vectors, queries = cut(usable(vectors)), cut(usable(queries))
    shards, blocks = max(1, vectors.count() // SHARD), max(1, queries.count() // BLOCK)

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))
    keys = ["width", "shard", "block"]

    def search(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if held.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, own = held["vec_id"].to_numpy(), wanted["vec_id"].to_numpy()
        rows, score = VantageTree(ids, np.stack(held["embedding"])).search(own, np.stack(wanted["embedding"]), k, relax)
        some = rows >= 0
        return pd.DataFrame({"query_id": np.repeat(own, some.sum(1)), "vec_id": ids[rows[some]], "score": score[some]})

    found = asked.groupBy(*keys).cogroup(dealt.groupBy(*keys))
    found = found.applyInPandas(lambda wanted, held: search(held, wanted), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    vectors = read_input(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
