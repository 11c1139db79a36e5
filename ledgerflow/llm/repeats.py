"""Removing long strings of bytes that stand anywhere else.

Sorting all suffixes of a corpus brings equal stretches together. Only the
first ``SIZE`` bytes matter here, so the sort is depth-limited: it goes by most
significant digit, suffixes whose digits so far stand nowhere else drop out, and
groups that are still equal at full depth are exactly the repeated strings.

A digit is a hash of many bytes rather than one byte, and the first is not at a
suffix's start but at its anchor: the place in those ``SIZE`` bytes where the
hash of ``GRAM`` bytes is least. Equal strings have equal anchors. Neighbouring
suffixes nearly all share theirs, so one row stands for a block of them. Each
pass takes smaller blocks, and a block is settled early in two ways: if what its
suffixes have in common stands nowhere else, none is repeated; if all that they
span stands elsewhere too, all are. Equal blocks go on as one row with a count,
so that a string with very many copies is no more work than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import cut, documents, text_key
from ledgerflow.llm.sliding import mix, window_min
from ledgerflow.llm.words import encode

SIZE, GRAM = 400, 128
#: Suffixes for each anchor, and those in a block in each pass.
REACH = SIZE - GRAM + 1
STEPS = (REACH, 16, 1)
#: Bytes of a text that are looked at together.
SPAN = 1 << 19


def anchors(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all strings of ``SIZE`` bytes in a text: hash of the bytes
    there, place, and the first and last string that has this anchor."""
    found = []
    for start in range(0, len(raw) - SIZE + 1, SPAN):
        part = raw[start : start + SPAN + SIZE - 1]
        gram, size = mix(np.ndarray((len(part) - 7,), "<u8", part, strides=(1,))), 8
        while size < GRAM:
            gram = gram[:-size] * np.uint64(0x9E3779B97F4A7C15) + gram[size:]
            gram, size = gram ^ (gram >> np.uint64(29)), 2 * size
        # The place makes values unique, and the leftmost of equal ones the least.
        low = np.uint64((1 << 20) - 1)
        least = window_min((mix(gram) & ~low) | np.arange(len(gram), dtype=np.uint64), REACH) & low
        first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        place = least[first].astype(int)
        found.append((gram[place].view(np.int64), place + start, first + start, np.r_[first[1:], len(least)] - 1 + start))
    if not found:
        return (np.zeros(0, int),) * 4
    gram, place, first, last = (np.concatenate(x) for x in zip(*found, strict=True))
    # Strings on both sides of a border between spans may share their anchor, which is one all the same.
    new = np.r_[True, place[1:] != place[:-1]]
    return gram[new], place[new], first[new], last[np.r_[new[1:], True]]


def blocks(raw: bytes, place: int, first: int, last: int, step: int) -> Iterator[tuple[int, int, int, bytes]]:
    """The suffixes from ``first`` to ``last`` in blocks of ``step``, counted
    back from their anchor: the first and last of each block, a hash of what
    all its suffixes have in common, and one of all they span."""
    for block in range((place - last) // step, (place - first) // step + 1):
        high, low = place - block * step, place - min(block * step + step, REACH) + 1
        # Blocks are equal only at equal distances from their anchors, or a text would match itself.
        salt = step.to_bytes(2, "little") + block.to_bytes(2, "little")
        inner = hashlib.blake2b(raw[high : low + SIZE], digest_size=8, salt=salt).digest()
        # At a text's edge a span is shorter, and equals only those cut off in the same place.
        edge = max(0, -low).to_bytes(2, "little") + max(0, high + SIZE - len(raw)).to_bytes(2, "little")
        outer = hashlib.blake2b(raw[max(0, low) : high + SIZE], digest_size=16, salt=salt + edge).digest()
        yield max(first, low), min(last, high), int.from_bytes(inner, "little", signed=True), outer


def _open_blocks(texts: DataFrame, step: int) -> DataFrame:
    """One row for each block of ``step`` suffixes among the ``todo`` of each text."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at in range(0, len(b), 500):
                rows = [
                    (key, n, t["place"], *block)
                    for key, text, n, todo in b.iloc[at : at + 500][["key", "text", "n", "todo"]].itertuples(index=False)
                    for raw in [encode(text)]
                    for t in todo
                    for block in blocks(raw, t["place"], t["first"], t["last"], step)
                ]
                yield pd.DataFrame(rows, columns=["key", "n", "place", "first", "last", "inner", "outer"])

    return texts.mapInPandas(split, "key binary, n long, place int, first int, last int, inner long, outer binary")


def repeated_suffixes(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Which suffixes start with a string that stands anywhere else.

    Returns the key of each text that is long enough and its number of copies
    (key, id, n); the texts that share a string of ``GRAM`` bytes with another
    or have it twice (key, text, n); and the repeated suffixes of those without
    copies (key, first, last). All of a text with copies is repeated.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            grams = []
            for text in b["text"]:
                gram, times = np.unique(anchors(encode(text))[0], return_counts=True)
                grams.append(np.r_[gram, gram[times > 1]])  # twice if it is twice in the text
            yield pd.DataFrame({"id": b["id"], "key": b["key"], "grams": grams})

    named = docs.select("text", text_key().alias("key"), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("id"))
    scanned = cut(named.where(F.octet_length("text") >= SIZE).mapInPandas(scan, "id long, key binary, grams array<long>"))
    copies = cut(scanned.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("n")))
    grams = scanned.join(copies, ["key", "id"]).select("key", "id", "n", F.explode("grams").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count("*").alias("times")).where("times > 1")
    found = grams.join(shared, "gram").groupBy("key", "id", "n").agg(F.collect_set("gram").alias("grams"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            todo = []
            for text, known in zip(b["text"], b["grams"], strict=True):
                gram, *where = anchors(encode(text))
                some = np.isin(gram, known)
                todo.append([dict(zip(("place", "first", "last"), x, strict=True)) for x in zip(*(w[some].tolist() for w in where), strict=True)])
            yield b[["key", "text", "n"]].assign(todo=todo)

    todo = "array<struct<place:int,first:int,last:int>>"
    texts = cut(named.join(found, ["id", "key"]).mapInPandas(place, f"key binary, text string, n long, todo {todo}"))
    spans, current = [], texts
    for step in STEPS:
        rows = cut(_open_blocks(current, step))
        ref = F.xxhash64("key", "place", "first")
        same = cut(rows.groupBy("inner", "outer").agg(F.sum("n").alias("total"), F.min(ref).alias("ref")))
        repeated = same.where("total > 1").select("inner", "outer")
        spans.append(rows.where("n = 1").join(repeated, ["inner", "outer"]).select("key", "first", "last"))
        if step == 1:
            break
        # What blocks have in common stands in different surroundings: look closer, at one of each kind.
        # Stored, so that the join below can split one that is in very many places.
        differ = cut(same.groupBy("inner").agg(F.count("*").alias("kinds")).where("kinds > 1"))
        chosen = rows.join(same.join(differ, "inner").drop("total"), ["inner", "outer"]).where(ref == F.col("ref"))
        closer = chosen.groupBy("key").agg(F.collect_list(F.struct("place", "first", "last")).alias("todo"))
        current = texts.drop("todo").join(closer, "key")
    return copies, texts.drop("todo"), spans[0].unionByName(spans[1]).unionByName(spans[2])


def left_over(text: str | None, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The bytes of a text that no repeated string covers, and the number of
    runs removed. ``spans`` are ranges of first bytes of such strings."""
    raw = encode(text)
    edge = np.zeros(len(raw) + 1, int)
    for first, last in spans:
        edge[first] += 1
        edge[last + SIZE] -= 1
    gone = edge.cumsum()[:-1] > 0
    return np.frombuffer(raw, np.uint8)[~gone].tobytes(), int((np.diff(np.r_[False, gone].astype(np.int8)) == 1).sum())


def remove_repeats(docs: DataFrame, of: Callable[[Column], Column] = lambda kept: kept) -> DataFrame:
    """Remove every byte covered by a 400-byte string that also starts anywhere
    else, in the same text or another; all places lose it.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal runs removed) and kept
    for every row: the bytes left, or what ``of`` makes of them, such as a
    digest, which is then all that is shuffled. What is left may end within a
    letter of several bytes. Null counts as an empty text, and rows that repeat
    count as copies.
    """
    copies, texts, spans = repeated_suffixes(docs)
    spans = spans.distinct().groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [left_over(t, [(x["first"], x["last"]) for x in s]) for t, s in zip(b["text"], b["spans"], strict=True)]
            yield pd.DataFrame(rows, columns=["left", "n_spans"]).assign(key=b["key"].array)

    cleaned = texts.where("n = 1").select("key", "text").join(spans, "key").mapInPandas(clean, "key binary, left binary, n_spans long")
    gone = copies.where("n > 1").select("key", F.lit(b"").alias("left"), F.lit(1).cast("long").alias("n_spans"))
    changed = cut(gone.unionByName(cleaned).select("key", "n_spans", F.octet_length("left").alias("n_left"), of(F.col("left")).alias("left")))
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    every = docs.select("doc_id", text_key().alias("key"), F.octet_length(raw).cast("long").alias("n_bytes"), of(raw).alias("raw"))
    return every.join(changed, "key", "left").select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.coalesce("n_left", "n_bytes")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("left", "raw").alias("kept"),
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated strings, as a digest."""
    return remove_repeats(documents(spark, data_dir), lambda kept: F.sha2(kept, 256)).withColumnRenamed("kept", "kept_sha256")
