"""Quality classifier: gradient-boosted trees over document statistics.

Each text is boiled down to a few numbers (see ``STATISTICS``). Trees are grown
on histograms of these numbers, and all have the same depth, so a forest is
three flat arrays and a batch of documents walks down all trees at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import cut, documents, hash_limit, held_out
from ledgerflow.sources.tables import read_input

#: Labelled documents to learn from at most; they are chosen by a hash.
LEARNED = 20_000
BINS, DEPTH, TREES, RATE, SMOOTH = 64, 4, 120, 0.1, 1.0
#: A score from here on counts as good quality.
GOOD = 0.3

STATISTICS = (
    "bytes", "words", "word_length", "distinct_words", "top_word", "distinct_lines", "line_length", "short_lines",
    "upper", "lower", "digits", "spaces", "line_breaks", "full_stops", "commas", "bars", "exclamations", "signs",
    "brackets", "non_ascii", "capitalised", "long_words", "one_letter_words", "same_neighbours",
)


def _bytes(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars))


_KINDS = np.array([
    _bytes(bytes(range(65, 91))), _bytes(bytes(range(97, 123))), _bytes(b"0123456789"), _bytes(b" \t"), _bytes(b"\n"), _bytes(b"."),
    _bytes(b","), _bytes(b"|"), _bytes(b"!?"), _bytes(b"#$%&*@^~_=+"), _bytes(b"()[]{}<>/\\"), _bytes(bytes(range(128, 256))),
], float).T


def statistics(text: str | None) -> list[float]:
    """The numbers of ``STATISTICS`` for a whole text; mostly shares from 0 to 1."""
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(raw, minlength=256) @ _KINDS / max(len(raw), 1)
    words, lines = text.split(), text.split("\n")
    n, counts = max(len(words), 1), Counter(words)
    lengths = np.fromiter(map(len, words), int, len(words))
    return [
        np.log1p(len(raw)), np.log1p(len(words)), float(lengths.sum()) / n, len(counts) / n, max(counts.values(), default=0) / n,
        len(set(lines)) / len(lines), np.log1p(len(words) / len(lines)), sum(len(x) < 30 for x in lines) / len(lines), *kinds,
        sum(map(str.istitle, counts)) / max(len(counts), 1), float((lengths > 12).sum()) / n, float((lengths == 1).sum()) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
    ]


@dataclass
class Forest:
    """Complete binary trees as arrays: a row for each tree, inner nodes by
    level. A document goes right where its statistic is over the limit."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        trees, node = np.arange(len(self.leaf)), np.zeros((len(x), len(self.leaf)), int)
        rows, inner = np.arange(len(x))[:, None], self.feature.shape[1]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.limit[trees, node])
        return 1 / (1 + np.exp(-self.start - self.leaf[trees, node - inner].sum(1)))


def grow(x: np.ndarray, y: np.ndarray, trees: int = TREES) -> Forest:
    """Boost trees for the log loss of labels ``y`` (0 or 1)."""
    inner = 2**DEPTH - 1
    mean = np.clip(y.mean(), 0.01, 0.99) if len(y) else 0.5
    forest = Forest(float(np.log(mean / (1 - mean))), np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if len(set(y)) < 2:
        return Forest(forest.start, forest.feature[:0], forest.limit[:0], forest.leaf[:0])
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], 1)
    cell, n_features = binned + np.arange(x.shape[1]) * BINS, x.shape[1]
    raw = np.full(len(x), forest.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, curve, node = y - p, np.maximum(p * (1 - p), 1e-6), np.zeros(len(x), int)
        for level in range(DEPTH):
            width, base = 2**level, 2**level - 1
            place = ((node - base)[:, None] * n_features * BINS + cell).ravel()
            shape = (width, n_features, BINS)
            g, h = (np.bincount(place, np.repeat(v, n_features), np.prod(shape)).reshape(shape).cumsum(2) for v in (slope, curve))
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + SMOOTH) + (g_all - g) ** 2 / (h_all - h + SMOOTH) - g_all**2 / (h_all + SMOOTH)
            gain[:, :, -1] = 0
            best = gain.reshape(width, -1).argmax(1)
            split = gain.reshape(width, -1).max(1) > 1e-6
            feature, at = best // BINS, best % BINS
            forest.feature[t, base : base + width] = feature
            forest.limit[t, base : base + width] = np.where(split, edges[np.minimum(at, BINS - 2), feature], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(x)), forest.feature[t, node]] > forest.limit[t, node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, curve))
        forest.leaf[t] = RATE * g / (h + SMOOTH)
        raw += forest.leaf[t][node - inner]
    return forest


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each text, as an array of doubles."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "x": [statistics(t) for t in b["text"]]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(rows, "doc_id long, x array<double>")


def score_quality(docs: DataFrame, labels: DataFrame, learned: int = LEARNED) -> DataFrame:
    """Score every text for quality from its statistics alone.

    Returns doc_id, held_out, score (0 to 1, higher is better) and predicted
    (1 from ``GOOD`` on). ``labels`` has doc_id and quality; at most ``learned``
    of those that aren't held out are learned from, and null labels are passed
    over. Null counts as an empty text. Without labels of both kinds, all
    documents have the same score.
    """
    measured = cut(measure(docs))
    known = labels.where(F.col("quality").isNotNull() & ~held_out()).select(F.col("doc_id").cast("long"), "quality")
    labelled = measured.join(known, "doc_id")
    # Every task sends its smallest hashes to the driver; most are dropped before.
    few = labelled.where(F.xxhash64("doc_id") <= hash_limit(learned, labelled.count()))
    sample = few.orderBy(F.xxhash64("doc_id"), "doc_id").limit(learned).toPandas()
    x = np.array(sample["x"].tolist(), float).reshape(len(sample), len(STATISTICS))
    held = docs.sparkSession.sparkContext.broadcast(grow(x, sample["quality"].to_numpy(float)))

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([held.value.score(np.stack(x[i : i + 1000])) for i in range(0, len(x), 1000)] or [np.zeros(0)]))

    scored = measured.select("doc_id", held_out().alias("held_out"), score("x").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the label table."""
    return score_quality(documents(spark, data_dir), read_input(spark, data_dir, "labels"))
