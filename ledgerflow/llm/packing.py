"""Packing tokenised documents into training windows by best-fit decreasing.

Best fit looks only at lengths, and pieces of one length are interchangeable.
So the packing is worked out from how many pieces there are of each length: at
most one count per length, however large the corpus. Open windows are kept as
ranges with equal room, and a segment tree over the room left finds the
tightest that still fits. The plan that results, a few ranges per length, goes
back to all pieces in one join. Every piece gets the place that packing them
one after another would have given it.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.bpe import definition, word_bpe
from ledgerflow.llm.corpus import cut, documents

#: Pieces of one length that one task numbers.
NUMBERED = 20_000
#: Tokens, padding included, that a task hands on at once.
TOKENS = 2_000_000
PLAN = "length long, first long, n long, per_window long, first_sequence long, used long"


class RoomTree:
    """Segment tree over room left, 0 to ``size``: finds the least room of at
    least some length that any open window has."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, room: int, is_open: bool) -> None:
        at = room + self.leaves
        self.open[at] = is_open
        while at > 1:
            at //= 2
            self.open[at] = self.open[2 * at] or self.open[2 * at + 1]

    def tightest(self, length: int) -> int | None:
        at = length + self.leaves
        while not self.open[at]:
            while at % 2:  # a right child: nothing further right below this parent
                at //= 2
                if at <= 1:
                    return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        return at - self.leaves


def plan_windows(counts: dict[int, int], size: int) -> list[tuple[int, ...]]:
    """Best-fit decreasing over ``counts`` pieces of each length.

    Returns rows of ``PLAN``: pieces ``first`` to ``first + n - 1`` of a
    length go, ``per_window`` to each, to windows from ``first_sequence`` on,
    behind the ``used`` tokens there.
    """
    tree, rooms, plan, opened = RoomTree(size), defaultdict(list), [], 0

    def keep(room: int, first: int, n: int) -> None:
        if room and n:
            rooms[room].append((first, n))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, n = size, opened, -(-left // (size // length))
                opened += n
            else:
                first, n = rooms[room].pop()
                tree.mark(room, bool(rooms[room]))
            # The window just filled is the tightest for the next piece too, while it has room.
            each = room // length
            full = min(n, left // each)
            rest = min(left - full * each, each - 1) if full < n else 0
            took = full * each + rest
            plan.append((length, placed, took, each, first, size - room))
            keep(room - each * length, first, full)
            keep(room - rest * length, first + full, 1 if rest else 0)
            keep(room, first + full + (rest > 0), n - full - (rest > 0))
            placed, left = placed + took, left - took
    return plan


def cut_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 2048, end_id: int = 1, ids: bool = False) -> DataFrame:
    """Tokenise each text, add ``end_id``, and cut it into full windows and a rest.

    Returns doc_id, start, length, ids_crc32 and doc_tokens for each piece,
    and the ids themselves if asked for. A null or empty text is one piece
    that holds ``end_id`` alone.
    """
    held = docs.sparkSession.sparkContext.broadcast(definition(tokenizer))
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = word_bpe(held.value, speculate=False)

        def table(rows: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]).astype({"doc_id": "Int64"})
            return out if ids else out.drop(columns="ids")

        for b in batches:
            rows: list[tuple] = []
            held_tokens = 0
            for doc_id, found in zip(b["doc_id"].array, bpe.encode(b["text"]), strict=True):
                found += end
                for at in range(0, len(found), 4 * size):
                    piece = found[at : at + 4 * size]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(found) // 4, np.frombuffer(piece, "<i4") if ids else None))
                    held_tokens += size
                    if held_tokens >= TOKENS:
                        yield table(rows)
                        rows, held_tokens = [], 0
            yield table(rows)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, schema)


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Give every row of ``pieces`` a place in a window of ``size`` tokens.

    ``pieces`` needs a column ``length`` from 1 to ``size``; all others are
    kept, and sequence_id and offset are added. Windows are filled without
    gaps from 0. An empty table gives an empty one. Pieces of one length may be
    any share of all rows: they are numbered in groups of bounded size.
    """
    pieces = cut(pieces)
    spark, names = pieces.sparkSession, pieces.columns
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(plan_windows(counts, size), PLAN)
    groups = max(1, sum(counts.values()) // NUMBERED)
    others = [c for c in names if not c.startswith("ids")]
    salted = pieces.withColumn("_group", F.pmod(F.xxhash64(*others), F.lit(groups)).cast("int"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        salted.groupBy("length", "_group").agg(F.count("*").alias("_n"))
        .select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    number = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*others)) - 1
    numbered = salted.withColumn("_number", number).join(starts, ["length", "_group"])
    at = F.col("_before") + F.col("_number") - F.col("first")
    return (
        numbered.join(F.broadcast(plan), "length")  # a few ranges for each length
        .where((at >= 0) & (at < F.col("n")))
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(at / F.col("per_window")))
        .withColumn("offset", F.col("used") + at % F.col("per_window") * F.col("length"))
        .select(*names, "sequence_id", "offset")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each window, from packed pieces that carry ids."""
    part = F.struct("offset", "ids")
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(F.sort_array(F.collect_list(part)), lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces in windows of 2048 tokens, nearly all full."""
    return pack(cut_documents(documents(spark, data_dir)))
