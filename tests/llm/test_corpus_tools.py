"""Corpus operators against brute force, exact round trips and held-out
accuracy, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from ledgerflow.llm import bpe, components, exact_dedup, language, nearest, packing, quality, repeats, token_counts
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n long, key string, kept string"
SOUNDS = {"en": "the and ing wh ould th er on", "de": "sch und ein ich keit ung der ü", "fr": "eau que les oi ai é ment la"}


def words(rng: random.Random, n: int, lang: str = "en") -> str:
    sounds = SOUNDS[lang].split()
    return " ".join("".join(rng.choices(sounds, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts in three languages, with copies, near copies, a shared passage, and
    null, empty, sign-only, very long and repeated rows."""
    rng = random.Random(7)
    texts = [(words(rng, rng.randint(20, 200), lang), lang) for lang in SOUNDS for _ in range(25)]
    near = texts[0][0] + " " + words(rng, 3)
    passage = words(rng, 80)
    mixed = [(f"{words(rng, 40)} {passage} {words(rng, 30)}", "en") for _ in range(3)]
    odd = [(None, "en"), ("", None), ("  \n ", None), ("?! 12", "de"), (words(rng, 30_000), "en"), ("x" * 5000, None)]
    texts += [(near, "en"), texts[1], texts[1], texts[1], *mixed, *odd]
    out = [(i, t, lang, "made-up", len(t or ""), 1, "clash", "clash") for i, (t, lang) in enumerate(texts)]
    return [*out, out[3], (None, "a row without an id", None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_copies(docs, rows):
    got = exact_dedup.find_copies(docs).collect()
    groups = Counter(r[1] or "" for r in rows)
    last = {}
    for i, text, *_ in rows:
        last[text or ""] = max(last.get(text or "", -1), -1 if i is None else i)
    text_of = {r[0]: r[1] or "" for r in rows}
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None:
            text = text_of[r.doc_id]
            assert (r.keep_id, r.group_size, r.kept) == (last[text], groups[text], r.doc_id == last[text])
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_a_full_bucket_is_split():
    assert exact_dedup.directory({0: 5, 1: 5, 2: 1}, 2, 6) == [0, 1, 2, 2]
    assert exact_dedup.directory({}, 0, 6) == [0]


def edited(rng: random.Random, text: str, places: range) -> str:
    """A copy with a new word at each of ``places``."""
    word = text.split()
    for at in places:
        word[at] = f"edit{rng.randrange(10**9)}"
    return " ".join(word)


def chains(rng: random.Random) -> list[str]:
    """Texts made by editing one another, where none is like all others."""
    texts = []
    for _ in range(3):
        texts.append(words(rng, 300))
        for i in range(25):
            texts.append(edited(rng, texts[-1 - rng.randrange(min(i + 1, 4))], range(rng.randrange(5, 55), 295, 70)))
    return texts


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)]
    got = dict(components.connected_components(spark.createDataFrame(chain, "node long, to long")).collect())
    assert got == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}


def test_languages(docs, rows):
    got = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert all(got[r[0]].lang_pred == r[2] for r in rows[:75])
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i, t, *_ in rows if not any(map(str.isalpha, t or "")))


def test_repeated_bytes(docs, rows):
    raw = [(r[0], (r[1] or "").encode()) for r in rows]
    size = repeats.SIZE
    seen = Counter(t[i : i + size] for _, t in raw for i in range(len(t) - size + 1))
    want = {}
    for i, t in raw:
        gone = np.zeros(len(t), bool)
        for at in range(len(t) - size + 1):
            if seen[t[at : at + size]] > 1:
                gone[at : at + size] = True
        want[i] = (len(t), int(gone.sum()), bytes(b for b, g in zip(t, gone, strict=True) if not g))
    got = repeats.remove_repeats(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in got} == want


def test_a_long_text_does_not_repeat_itself(spark):
    """Longer than two of the spans that are looked at together."""
    text = random.Random(4).randbytes(600_000).hex()  # made up for the test
    assert len(text) > 2 * repeats.SPAN
    places = repeats.anchors(text.encode())[1]
    assert len(np.unique(places)) == len(places)
    got = repeats.remove_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (got.n_removed, got.n_spans, bytes(got.kept)) == (0, 0, text.encode())


def test_encoding_equals_the_library(rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, rng = Tokenizer.from_file(path), random.Random(3)
    letters = "aabnnetth \n'srdm01._-!ÉéΣςßİ中あ한\x1c\x85\xa0<|>"
    texts = [r[1] or "" for r in rows] + ["".join(rng.choices(letters, k=rng.randint(0, 90))) for _ in range(3000)] + ["a<|endoftext|>b"]
    for speculate in (True, False):
        own = bpe.WordBpe(bpe.definition(path), speculate)
        for text, ids in zip(texts, own.encode(texts), strict=True):
            want = library.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == want
            assert own.decode(np.array(want)) == library.decode(want, skip_special_tokens=False)


def test_piece_counts_equal_greedy_matching():
    counter = token_counts.PieceCounter([bytes([b]) for b in range(256)] + [b"ab", b"abcd", b"bc", b"cde", b"bcdef"])
    pieces = {b"ab", b"abcd", b"bc", b"cde", b"bcdef"}
    rng = random.Random(5)
    for word in ("".join(rng.choices("abcdefg", k=rng.randint(0, 12))) for _ in range(2000)):
        left, n = word.encode(), 0
        while left:
            left = left[next(k for k in range(len(left), 0, -1) if k == 1 or left[:k] in pieces) :]
            n += 1
        assert counter[word] == n


def test_packing_is_best_fit_decreasing(docs, rows):
    packed = packing.pack(packing.cut_documents(docs, size=64, ids=True), size=64)
    got = packed.toPandas().sort_values(["sequence_id", "offset"])
    filled = got.groupby("sequence_id").length
    assert (filled.cumsum() - got.length == got.offset).all() and filled.sum().max() <= 64
    rooms = []
    for length in sorted(got.length, reverse=True):
        room = min((r for r in rooms if r >= length), default=None)
        if room is not None:
            rooms.remove(room)
        rooms.append((64 if room is None else room) - length)
    assert sorted(64 - filled.sum()) == sorted(rooms)
    assert sum(len(r.ids) for r in packing.sequences(packed).collect()) == got.length.sum()


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(size=6).tolist()) for i in range(900)]
    vectors += [(900 + i, vectors[3][1]) for i in range(30)] + [(990, None), (991, [0.0] * 6), (992, [float("nan")] * 6), (993, [None] * 6)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = nearest.nearest(df, df.where("vec_id % 20 = 0"), relax=1.0).toPandas().groupby("query_id").vec_id.apply(list)
    ids, points = np.arange(930), np.array([v for _, v in vectors[:930]])
    assert sorted(got.index) == list(range(0, 930, 20))
    for query, found in got.items():
        score = np.where(ids == query, -np.inf, (points * points[query]).sum(1))
        assert found == np.lexsort((ids, -score))[:20].tolist()


def test_quality_on_held_out_documents(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, 40) if i % 3 else words(rng, 40).upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = quality.score_quality(df.select("doc_id", "text"), df.select("doc_id", "quality")).where("held_out").collect()
    assert len(got) > 50 and all(r.predicted == int(r.doc_id % 3 > 0) for r in got)


def late_passage(lacking: int) -> list[tuple[int, str]]:
    """Documents with a common key, of which only the last two share a passage."""
    rng = random.Random(11)
    first, last, between = words(rng, 22), words(rng, 22), words(rng, 25)
    texts = [f"{first} {words(rng, 25)} {last}" for _ in range(lacking)] + [f"{words(rng, 9)} {first} {between} {last} {words(rng, 9)}" for _ in range(2)]
    return list(enumerate(texts))
