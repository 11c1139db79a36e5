"""Language and quality models against plain versions of the same rules."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ledgerflow.llm import language, quality
from ledgerflow.llm.corpus import hash_limit
from tests.llm.test_corpus_tools import words


def test_language_scores_equal_the_exact_kernel():
    rng = random.Random(5)
    texts = [(lang, words(rng, 30, lang)) for lang in ("en", "de", "fr") for _ in range(8)]
    sets = [set(language.grams(t).tolist()) for _, t in texts]
    model = language.fit([(lang, np.array(sorted(s), np.int32)) for (lang, _), s in zip(texts, sets, strict=True)], landmarks=8)
    kernel = np.array([[len(a & b) / math.sqrt(len(a) * len(b)) for b in sets] for a in sets])
    target = np.array([[lang == name for name in model.languages] for lang, _ in texts], float)
    share = np.full(len(texts), 1 / 8)
    ridge = language.RIDGE * (share * kernel.diagonal()).sum() / len(texts)
    exact = kernel @ np.linalg.solve(share[:, None] * kernel + ridge * np.eye(len(texts)), share[:, None] * target)
    assert np.allclose(model.presence([language.grams(t) for _, t in texts]) @ model.weights, exact, atol=1e-3)


def test_quality_scores_equal_a_walk_from_node_to_node():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 5))
    y = (x[:, 0] * x[:, 1] + 0.3 * rng.normal(size=600) > 0).astype(float)
    forest = quality.grow(x, y, trees=20)

    def walk(row: np.ndarray) -> float:
        total = forest.start
        for feature, limit, leaf in zip(forest.feature, forest.limit, forest.leaf, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            total += leaf[node - len(feature)]
        return 1 / (1 + math.exp(-total))

    assert np.allclose(forest.score(x), [walk(row) for row in x])
    assert ((forest.score(x) > 0.5) == y).mean() > 0.8


def test_quality_of_null_empty_and_very_long_texts(spark):
    rng = random.Random(4)
    texts = [words(rng, 60) if i % 2 else "!! | 1 " * 40 for i in range(200)]
    rows = [(i, t, i % 2) for i, t in enumerate(texts)] + [(900, None, None), (901, "", None), (902, words(rng, 40_000), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = {r["doc_id"]: r["score"] for r in quality.score_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality")).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert got[900] == got[901]


@pytest.mark.parametrize("rows", [0, 3, 5000, 200_000])
def test_enough_rows_pass_the_hash_limit(rows):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, rows)
    passed = int((hashes <= hash_limit(500, rows)).sum())
    assert min(rows, 500) <= passed <= 1400 or passed == rows


def test_samples_do_not_depend_on_the_limit(spark):
    """A language with very many texts gives the same model as a plain ranking of all."""
    rng = random.Random(9)
    docs = spark.createDataFrame([(i, words(rng, 8), "en") for i in range(3000)] + [(5000 + i, words(rng, 8, "de"), "de") for i in range(30)], "doc_id long, text string, lang string")
    few, ranked = language.learn_languages(docs, 20), docs.where(~language.held_out()).selectExpr("*", "xxhash64(doc_id) AS h").orderBy("h", "doc_id").collect()
    chosen = [r for lang in ("de", "en") for r in [r for r in ranked if r["lang"] == lang][:20]]
    plain = language.fit([(r["lang"], np.unique(language.grams(r["text"]))) for r in chosen])
    assert few.languages == plain.languages and np.allclose(few.weights, plain.weights)
