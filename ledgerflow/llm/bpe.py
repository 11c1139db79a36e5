"""Byte-pair encoding of whole texts by speculation and verification.

A byte-pair encoder normally merges every word pair by pair. Here greedy
longest match proposes the pieces of each new word at once. A sequence of
pieces is the true encoding exactly if every two neighbours would also stay
apart when encoded on their own, and that is checked for all neighbours of all
new words together, in numpy. Only words that fail are merged step by step.

Words repeat, so each task keeps the ids of those it has seen (bounded, see
``WORDS``) and a text becomes a join of known byte strings.
"""

from __future__ import annotations

import functools
import gc
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import documents

#: Words, and runs of words and signs, whose ids a Python worker keeps (at most some 170 MB). An executor has a worker for each core.
WORDS, RUNS = 600_000, 250_000
#: Words of more byte letters are merged one by one.
LONG = 60
NEVER = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files:
    printable Latin-1 letters for themselves, the rest from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a tokenizer file of the ``tokenizers`` library
    whose words end in a suffix, with NFC, white-space and lower-case rules."""

    def __init__(self, definition: str, speculate: bool = True):
        self.speculate = speculate
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (self.vocab | self.special).items()}
        self.letters = byte_letters()
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        n = max(self.vocab.values()) + 1
        # When a token comes into being (the rank of its merge, -1 for single letters), and of what.
        self.born, self.left, self.right = np.full(n, -1), np.zeros(n, int), np.zeros(n, int)
        pairs = np.array([(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in model["merges"]]).reshape(-1, 3)
        self.made, ranks = pairs[:, 2], np.arange(len(pairs))
        self.born[self.made], self.left[self.made], self.right[self.made] = ranks, pairs[:, 0], pairs[:, 1]
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]
        self.trie: dict = {}
        for token, i in self.vocab.items() if speculate else ():
            node = self.trie
            for c in token.removesuffix(self.end) + "\0" * token.endswith(self.end):
                node = node.setdefault(c, {})
            node["id"] = i
        self.by_word: dict[str, bytes] = {}
        self.by_run: dict[str, bytes] = {}

    def propose(self, word: str) -> list[int]:
        """Greedy longest match over a word's byte letters. The last token must
        carry the word's end, so no other may take the last letter."""
        out, at, last = [], 0, len(word)
        word += "\0"
        while at <= last:
            node, path = self.trie, []
            for letter in word[at:]:
                node = node.get(letter)
                if node is None:
                    break
                path.append(node)
            while "id" not in path[-1] or at + len(path) == last:
                path.pop()
            out.append(path[-1]["id"])
            at += len(path)
        return out

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of tokens, whether merging their joined letters gives
        the two tokens back.

        The letters next to the border belong to ever larger tokens as merges
        go on. Going back in time from the full tokens, each pair that stood
        side by side is looked up: a merge across the border that ranks before
        the merge that ended either side would have come first. Of equal
        merges, the leftmost comes first.
        """
        ok = np.ones(len(left), bool)
        at, a, b = np.arange(len(left)), left.copy(), right.copy()
        end_a, end_b = np.full(len(left), NEVER), np.full(len(left), NEVER)
        while len(at):
            rank = self.rank(a, b)
            crossed = (rank < end_a) & (rank <= end_b) & (rank < NEVER)
            ok[at[crossed]] = False
            born_a, born_b = self.born[a], self.born[b]
            go = ~crossed & ((born_a >= 0) | (born_b >= 0))
            undo_a = born_a > born_b
            end_a, end_b = np.where(undo_a, born_a, end_a)[go], np.where(undo_a, end_b, born_b)[go]
            a, b, at = np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go], at[go]
        return ok

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of tokens; NEVER if none."""
        key = left << 32 | right
        found = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[found] == key, self.pair_ranks[found], NEVER)

    def spell(self, word: str) -> list[int]:
        """The single-letter tokens that merging starts from."""
        return [self.vocab[c] for c in word[:-1]] + [self.vocab[word[-1] + self.end]]

    def merge(self, words: list[str]) -> list[list[int]]:
        """Exact merging of many words at once: in each turn, every word has
        its lowest-ranking pair merged, the leftmost among equals."""
        ids = np.full((len(words), max(map(len, words)) + 1), -1)
        for row, word in zip(ids, words, strict=True):
            row[: len(word)] = self.spell(word)
        out: list[list[int]] = [[]] * len(words)
        at, column = np.arange(len(words)), np.arange(ids.shape[1])
        ranks = self.rank(ids, np.roll(ids, -1, 1))
        while len(at):
            where = ranks.argmin(1)
            low = ranks[np.arange(len(at)), where]
            for i in np.flatnonzero(low == NEVER):
                out[at[i]] = ids[i][ids[i] >= 0].tolist()
            go = low < NEVER
            at, ids, ranks, where, low = at[go], ids[go], ranks[go], where[go], low[go]
            row, after = np.arange(len(at)), column > where[:, None]
            ids = np.where(after, np.roll(ids, -1, 1), ids)
            ranks = np.where(after, np.roll(ranks, -1, 1), ranks)
            ids[:, -1], ranks[:, -1] = -1, NEVER
            ids[row, where] = self.made[low]
            ranks[row, where] = self.rank(ids[row, where], ids[row, np.minimum(where + 1, len(column) - 1)])
            before = np.maximum(where - 1, 0)
            ranks[row, before] = self.rank(ids[row, before], ids[row, before + 1])
        return out

    def merge_long(self, word: str) -> list[int]:
        """Exact merging of one long word: all places of its lowest-ranking
        pair at once, which no later merge can precede."""
        ids = np.array(self.spell(word))
        while len(ids) > 1:
            ranks = self.rank(ids[:-1], ids[1:])
            if (low := ranks.min()) == NEVER:
                break
            where = np.flatnonzero(ranks == low)
            # Of overlapping places, as in a run of one letter, every second counts.
            start = np.r_[True, np.diff(where) > 1]
            first = np.maximum.accumulate(np.where(start, np.arange(len(where)), 0))
            where = where[(np.arange(len(where)) - first) % 2 == 0]
            ids[where] = self.made[low]
            ids = np.delete(ids, where + 1)
        return ids.tolist()

    def learn(self, words: Iterable[str]) -> None:
        """Encode words not seen before, all together. Without speculation,
        all are merged, which is less work where most would fail the check."""
        new = [w for w in words if w not in self.by_word]
        if not new:
            return
        spelled = ["".join([self.letters[b] for b in w.encode()]) for w in new]
        ids: list[list[int]] = [[]] * len(new)
        failed = np.arange(len(new))
        if self.speculate:
            ids = [self.propose(s) for s in spelled]
            flat = np.array([i for x in ids for i in x], np.int64)
            owner = np.repeat(np.arange(len(ids)), [len(x) for x in ids])
            inner = owner[:-1] == owner[1:]
            failed = np.unique(owner[:-1][inner][~self.apart(flat[:-1][inner], flat[1:][inner])])
        again = sorted(failed.tolist(), key=lambda i: len(spelled[i]))
        short = [i for i in again if len(spelled[i]) <= LONG]
        for block in (short[i : i + 2000] for i in range(0, len(short), 2000)):
            for i, merged in zip(block, self.merge([spelled[i] for i in block]), strict=True):
                ids[i] = merged
        for i in again[len(short) :]:
            ids[i] = self.merge_long(spelled[i])
        self.by_word.update((w, np.array(x, "<u4").tobytes()) for w, x in zip(new, ids, strict=True))

    def encode_plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without special tokens. Each different run of letters
        and signs is looked up once for all texts."""
        texts = [_normalise(t) for t in texts]
        if any(sign in t for t in texts for sign in "\x1c\x1d\x1e\x1f"):  # white space for Arrow, signs for the tokenizer
            split = pa.array([regex.split(r"\s+", t) for t in texts], pa.large_list(pa.large_string()))
        else:
            split = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
        flat = split.flatten().dictionary_encode()
        runs, at = flat.dictionary.to_pylist(), flat.indices.to_numpy()
        if len(self.by_run) > RUNS:
            self.by_run.clear()
        if new := [r for r in runs if r not in self.by_run]:
            parts = [self.words.findall(run) for run in new]
            if len(self.by_word) > WORDS:
                self.by_word.clear()
            self.learn(set().union(*parts))
            self.by_run.update((run, b"".join(map(self.by_word.__getitem__, p))) for run, p in zip(new, parts, strict=True))
        found = [self.by_run[r] for r in runs]
        ids, size = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), int, len(found)) // 4
        start, length = (size.cumsum() - size)[at], size[at]
        end = np.r_[0, length.cumsum()]
        out = ids[np.arange(end[-1]) + np.repeat(start - end[:-1], length)]
        bounds = end[split.offsets.to_numpy()]
        return [out[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null
        counts as empty. Texts are taken about a megabyte at a time."""
        for block in blocks(texts):
            parts = [self.specials.split(t) if self.specials and any(s in t for s in self.special) else [t] for t in block]
            ids = iter(self.encode_plain([p for ps in parts for p in ps if p not in self.special]))
            for ps in parts:
                yield b"".join([np.array([self.special[p]], "<u4").tobytes() if p in self.special else next(ids) for p in ps])
            pa.default_memory_pool().release_unused()  # workers stay, and later stages need the room

    def decode(self, ids: np.ndarray) -> str:
        """Token strings parted by spaces, as the library decodes where the
        file names no decoder. Ids without a token give nothing."""
        return " ".join([t for t in map(self.names.get, ids.tolist()) if t is not None])


def _normalise(text: str) -> str:
    """Composed letters in lower case. Letters are taken one by one: a final
    sigma is no special case."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def blocks(texts: Iterable[str | None], size: int = 1_000_000) -> Iterator[list[str]]:
    """Lists of texts of about ``size`` letters, or one longer text."""
    block: list[str] = []
    held = 0
    for t in texts:
        block.append(t or "")
        held += len(t or "")
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


@functools.lru_cache(maxsize=2)
def word_bpe(definition: str, speculate: bool = True) -> WordBpe:
    """The encoder of a tokenizer file's text, built once in each Python worker
    and left out of later garbage collections."""
    bpe = WordBpe(definition, speculate)
    gc.freeze()
    return bpe


def definition(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Text of a tokenizer file: ``path``, or ``name`` in folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every text: doc_id, ids (array of int).

    ``tokenizer`` is a tokenizer file's path. A null or empty text has no ids.
    Rows that repeat are encoded each; other columns don't matter.
    """
    held = docs.sparkSession.sparkContext.broadcast(definition(tokenizer))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = word_bpe(held.value)
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "ids": [np.frombuffer(x, "<i4") for x in bpe.encode(b["text"])]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(encode, "doc_id long, ids array<int>")


def encoding_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """For every document, the number and digest of its token ids and the
    digest of the text decoded from them: a round trip that two systems can
    compare without exchanging ids."""
    held = docs.sparkSession.sparkContext.broadcast(definition(tokenizer))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = word_bpe(held.value)
        for b in batches:
            rows = [
                (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(np.frombuffer(ids, "<u4")).encode()).hexdigest())
                for ids in bpe.encode(b["text"])
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"]).assign(doc_id=b["doc_id"].array)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; see ``encoding_digests``."""
    return encoding_digests(documents(spark, data_dir))
