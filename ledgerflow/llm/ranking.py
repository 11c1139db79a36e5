"""Ranked lexical search over all documents, by hashed max-sketches.

A document's score for a query is a weighted sum over the query's terms, where a
term counts the more the rarer it is over all documents, and the more often it
stands in this one. Scoring every document exactly is most of the work of a
search, and nearly all of it is for documents that rank nowhere.

So each document's terms are folded into a sketch: a small array in which each
place keeps the greatest impact of the terms that hash to it. Looking up a
query's terms there can only overrate the document. All queries are looked up in
all sketches of a block at once, and documents are scored exactly in descending
order of these bounds, until the next bound is below the scores already found.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.bpe import blocks
from ledgerflow.llm.corpus import documents
from ledgerflow.llm.words import encode, words
from ledgerflow.sources.tables import read_input

#: Letters of query texts that are searched for in one pass over the documents.
QUERY_BLOCK = 4_000_000
#: Letters of documents that are looked at together, and lookups made at once.
BLOCK, LOOKUPS = 4_000_000, 2_000_000
#: Places of a sketch for each different term, rounded up to a power of two.
ROOM = 4
#: Documents that are scored exactly between two looks at the bounds.
STEP = 32


def terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each term of the texts, and the number of its text. Terms are
    runs of digits, letters, and anything that isn't ASCII; A to Z are lower-cased."""
    raw = [encode(t) for t in texts]
    found, start, _ = words(b"\n".join(raw))
    return found, np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), start, "right")


class Queries:
    """A block of queries: the different terms of all of them, and for each
    query its own terms with their number."""

    def __init__(self, texts: list[str]):
        found, owner = terms(texts)
        self.terms, term = np.unique(found, return_inverse=True)
        pairs, times = np.unique(owner * len(self.terms) + term, return_counts=True)
        self.term, self.times = pairs % max(len(self.terms), 1), times
        self.query, self.first = np.unique(pairs // max(len(self.terms), 1), return_index=True)
        self.weight = np.zeros(len(pairs), np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are terms of a query, and of which number."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == hashes)
        return hit, at[hit]


class Sketches:
    """The terms of a block of documents, exactly and as max-sketches."""

    def __init__(self, texts: list[str], queries: Queries, n_docs: int, n_terms: int):
        found, doc = terms(texts)
        length = np.bincount(doc, minlength=len(texts))
        norm = 25 + 75 * length * n_docs // max(n_terms, 1)
        code, names = pd.factorize(found)
        pair, times = np.unique(doc << 32 | code, return_counts=True)
        doc, hashes = pair >> 32, names[pair & 0xFFFFFFFF]
        impact = 1_000_000_000 * times // (1000 * times + 8 * norm[doc])
        self.width = 1 << np.ceil(np.log2(np.maximum(ROOM * np.bincount(doc, minlength=len(texts)), 16))).astype(int)
        self.start = np.r_[0, self.width.cumsum()]
        self.sketch = np.zeros(self.start[-1], np.int64)
        np.maximum.at(self.sketch, self.start[doc] + (hashes.view(np.int64) & (self.width[doc] - 1)), impact)
        self.queries = queries
        hit, term = queries.find(hashes)
        exact = doc[hit] * len(queries.terms) + term
        order = exact.argsort()
        self.exact, self.impact = np.r_[exact[order], -1], np.r_[impact[hit][order], 0]

    def bounds(self, docs: np.ndarray) -> np.ndarray:
        """The most that each of ``docs`` can score for each query."""
        place = self.queries.terms[self.queries.term].view(np.int64) & (self.width[docs] - 1)[:, None]
        return np.add.reduceat(self.sketch[self.start[docs][:, None] + place] * self.queries.weight, self.queries.first, axis=1)

    def scores(self, docs: np.ndarray, query: int) -> np.ndarray:
        """The exact scores of ``docs`` for one query."""
        own = slice(self.queries.first[query], [*self.queries.first, None][query + 1])
        wanted = docs[:, None] * len(self.queries.terms) + self.queries.term[own]
        at = np.searchsorted(self.exact[:-1], wanted)
        return (np.where(self.exact[at] == wanted, self.impact[at], 0) * self.queries.weight[own]).sum(1)


def _term_counts(docs: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Over all documents: how many have a term, how many terms there are, and
    how many documents have each term of the queries."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n_docs, n_terms, having = 0, 0, np.zeros(len(queries.terms), np.int64)
        for b in batches:
            for texts in blocks(b["text"], BLOCK):
                found, doc = terms(texts)
                n_docs, n_terms = n_docs + len(np.unique(doc)), n_terms + len(found)
                hit, term = queries.find(found)
                having += np.bincount(np.unique(doc[hit] * len(having) + term) % len(having), minlength=len(having))
        at = np.flatnonzero(having)
        yield pd.DataFrame({"term": np.r_[-2, -1, at], "n": np.r_[n_docs, n_terms, having[at]]})

    total = docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    found = dict(zip(total["term"].tolist(), total["n"].tolist(), strict=True))
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(i, 0) for i in range(len(queries.terms))])


def _search(docs: DataFrame, asked: pd.DataFrame, k: int) -> DataFrame | None:
    """The ``k`` best documents for each of a block of queries."""
    spark, queries = docs.sparkSession, Queries(asked["text"].tolist())
    if not len(queries.terms):
        return None
    n_docs, n_terms, having = _term_counts(docs, queries)
    weight = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in having.tolist()])
    queries.weight = weight[queries.term] * queries.times
    held = spark.sparkContext.broadcast(queries)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = held.value
        n = len(queries.query)
        best, ids = np.zeros((n, k), np.int64), np.zeros((n, k), np.int64)
        for b in batches:
            first = 0
            for texts in blocks(b["text"], BLOCK):
                doc_id = b["doc_id"].to_numpy()[first : (first := first + len(texts))]
                sketches = Sketches(texts, queries, n_docs, n_terms)
                step = max(LOOKUPS // len(queries.term), 1)
                for docs in (np.arange(i, min(i + step, len(texts))) for i in range(0, len(texts), step)):
                    bounds = sketches.bounds(docs).T
                    for q in np.flatnonzero(bounds.max(1) >= np.maximum(best[:, -1], 1)):
                        order = docs[(-bounds[q]).argsort()]
                        bound = bounds[q][order - docs[0]]
                        for at in range(0, len(order), STEP):
                            if bound[at] < max(best[q, -1], 1):
                                break
                            some = order[at : at + STEP]
                            score, found = np.r_[best[q], sketches.scores(some, q)], np.r_[ids[q], doc_id[some]]
                            top = np.lexsort((found, -score))[:k]
                            best[q], ids[q] = score[top], found[top]
        at, rank = np.nonzero(best)
        yield pd.DataFrame({"query": queries.query[at], "doc_id": ids[at, rank], "score": best[at, rank]})

    found = docs.mapInPandas(search, "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(i, None if pd.isna(x) else int(x)) for i, x in enumerate(asked["item_id"])], "query long, item_id long")
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Find the ``k`` highest-scoring documents for each item's text.

    ``docs`` has doc_id and text, ``items`` has item_id and text. Returns
    item_id, rank (from 1), doc_id and score, for scores above 0; equal scores
    rank by doc_id. Terms that repeat in an item count as often.

    Texts without terms, null ones included, neither match nor count. Rows without
    a doc_id are left out; rows that repeat one are documents of their own. Items
    that repeat as a whole are asked once. Other columns don't matter. Items are
    taken in blocks of bounded size, each in two passes over the documents.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    n_blocks = ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / QUERY_BLOCK)
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for i in range(n_blocks):
        asked = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == i).toPandas()
        found = _search(docs, asked, k)
        result = result.unionByName(found) if found else result
    return result


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to judge whether
    the corpus holds the benchmark's texts."""
    return rank_documents(documents(spark, data_dir), read_input(spark, data_dir, "benchmark"))
