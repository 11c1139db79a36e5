"""Counting word pieces in linear time, without building them.

Greedy longest match normally backs up whenever a longer piece fails to end.
Here a trie of the vocabulary has failure links: where no letter leads on, the
link names the node for what is left once the longest pieces so far are taken
off, and how many pieces those were. Each byte of a word is read once, and only
the number of pieces is kept.
"""

from __future__ import annotations

import base64
import functools
import gc
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.bpe import blocks
from ledgerflow.llm.corpus import documents

#: How texts are split before matching: contractions, letters, digits and signs, each with a space before it, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words whose counts a Python worker keeps.
CACHED = 500_000


class PieceCounter(dict):
    """Number of greedy longest-match pieces by word; unknown words are counted
    on first use. Every single byte must be a piece of the vocabulary."""

    def __init__(self, pieces: list[bytes]):
        super().__init__()
        self.next: list[dict[int, int]] = [{}]
        is_piece = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    is_piece.append(False)
                node = self.next[node][byte]
            is_piece[node] = True
        self.link, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = [0]
        for node in queue:  # by depth, so a node's parent and shorter nodes come first
            for byte, child in self.next[node].items():
                queue.append(child)
                if is_piece[child]:
                    self.link[child], self.popped[child] = 0, 1
                    continue
                at, popped = self.link[node], self.popped[node]
                while at >= 0 and byte not in self.next[at]:
                    at, popped = self.link[at], popped + self.popped[at]
                if at >= 0:
                    self.link[child], self.popped[child] = self.next[at][byte], popped

    def __missing__(self, word: str) -> int:
        node, count = 0, 0
        for byte in word.encode():
            while byte not in self.next[node]:
                count += self.popped[node]
                node = self.link[node]
            node = self.next[node][byte]
        while node:  # what is left at the end of the word
            count += self.popped[node]
            node = self.link[node]
        self[word] = count
        return count


@functools.lru_cache(maxsize=2)
def piece_counter(ranks: bytes) -> PieceCounter:
    counter = PieceCounter([base64.b64decode(line.split()[0]) for line in ranks.splitlines() if line])
    gc.freeze()
    return counter


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The number of greedy longest-match pieces of every text: doc_id, n_tokens.

    ``vocabulary`` is a rank file of byte strings (by default byte_bpe_50k.tiktoken
    in folder TOKENIZER_DIR). A null or empty text has none. Repeated rows are
    counted each.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        held = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter, words = piece_counter(held.value), regex.compile(SPLIT)
        for b in batches:
            counts = []
            for block in blocks(b["text"]):
                if len(counter) > CACHED:
                    counter.clear()
                counts += [sum(map(counter.__getitem__, words.findall(t))) for t in block]
            yield pd.DataFrame({"doc_id": b["doc_id"], "n_tokens": counts})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(count, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-piece counts of all documents, for budgets and sampling weights."""
    return count_tokens(documents(spark, data_dir))
