"""Language identification with string kernels.

Two texts are alike if they have many letter sequences in common. The kernel
counts the sequences of one to three letters present in both, divided by the
geometric mean of how many each has. A small set of landmark texts stands for
the whole kernel matrix (Nyström's approximation), and ridge regression of each
language against the rest gives their weights. As the kernel is linear in the
presence of sequences, landmarks and weights fold into one matrix, and a batch
of texts is scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import documents, hash_limit, held_out

#: Texts of each language to learn from, and how many of these are landmarks.
LEARNED, LANDMARKS = 500, 80
RIDGE = 0.01
UNKNOWN = "und"
#: Letters fall into 64 classes: 0 for what isn't a letter, 1 to 26 for a to z, the rest for all others.
CLASSES, OTHER = 64, 27
GRAMS = CLASSES**3 + CLASSES**2 + CLASSES
_ASCII = np.array([c - 96 if 97 <= c <= 122 else 0 for c in range(128)], np.int32)


def grams(text: str) -> np.ndarray:
    """Codes of the letter sequences of a text, repeats included."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    c = np.where(points < 128, _ASCII[np.minimum(points, 127)], OTHER + points % (CLASSES - OTHER)).astype(np.int32)
    two = c[:-1] * CLASSES + c[1:]
    return np.concatenate([c, two + CLASSES, two[:-1] * CLASSES + c[2:] + CLASSES + CLASSES**2])


def has_letters(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """``column`` gives each known sequence its row of ``weights`` (languages
    across); the last row is for all unknown ones."""

    languages: list[str]
    column: np.ndarray
    weights: np.ndarray

    def presence(self, texts: list[np.ndarray]) -> np.ndarray:
        found = np.zeros((len(texts), len(self.weights)), np.float32)
        for row, codes in zip(found, texts, strict=True):
            row[self.column[codes]] = 1
        found[:, -1] = 0
        return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """The language of each text and how sure it is, from 0 to 1."""
        out = pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        known = [i for i, t in enumerate(texts) if has_letters(t)] if self.languages else []
        for at in range(0, len(known), 256):
            rows = known[at : at + 256]
            scores = self.presence([grams(texts.iloc[i]) for i in rows]) @ self.weights
            out.loc[rows, "lang_pred"] = np.array(self.languages, object)[scores.argmax(1)]
            out.loc[rows, "score"] = np.clip(scores.max(1), 0, 1).astype(float)
        return out


def fit(samples: list[tuple[str, np.ndarray]], landmarks: int = LANDMARKS) -> LanguageModel:
    """Learn from pairs of language and distinct sequence codes."""
    languages = sorted({lang for lang, _ in samples})
    if not languages:
        return LanguageModel([], np.zeros(GRAMS, np.int32), np.zeros((1, 0), np.float32))
    chosen = [codes for name in languages for codes in [c for lang, c in samples if lang == name][:landmarks]]
    seen = np.unique(np.concatenate(chosen))
    column = np.full(GRAMS, len(seen), np.int32)
    column[seen] = np.arange(len(seen))
    model = LanguageModel(languages, column, np.zeros((len(seen) + 1, len(languages)), np.float32))
    marks = model.presence(chosen).astype(float)
    values, vectors = np.linalg.eigh(marks @ marks.T)
    strong = values > 1e-6 * values.max()
    root = vectors[:, strong] / np.sqrt(values[strong])
    to_features = marks.T @ root
    features = np.concatenate([model.presence([c for _, c in samples[i : i + 256]]) @ to_features for i in range(0, len(samples), 256)])
    target = np.array([[lang == name for name in languages] for lang, _ in samples], float)
    # Each language counts the same, however many texts it has.
    share = 1 / target.sum(0)[target.argmax(1)]
    gram = features.T @ (features * share[:, None])
    solved = np.linalg.solve(gram + RIDGE * np.eye(len(gram)) * gram.trace() / len(gram), features.T @ (target * share[:, None]))
    model.weights = (to_features @ solved).astype(np.float32)
    return model


def learn_languages(docs: DataFrame, learned: int = LEARNED) -> LanguageModel:
    """Fit on up to ``learned`` whole texts of each language, chosen by a hash,
    from the documents that aren't held out. Only text and lang are used."""
    labelled = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    # A language may have a third of all texts; only about as many as are needed meet in one task.
    limits = [F.lit(x) for lang, n in counts.items() for x in (lang, hash_limit(learned, n))]
    if limits:
        labelled = labelled.where(F.xxhash64("doc_id") <= F.create_map(*limits)[F.col("lang")])
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = labelled.select("lang", "text", F.row_number().over(order).alias("n")).where(F.col("n") <= learned)

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"lang": b["lang"], "n": b["n"], "codes": [np.unique(grams(t)) for t in b["text"]]})

    rows = sample.mapInPandas(codes, "lang string, n int, codes array<int>").toPandas()
    rows = rows.sort_values(["lang", "n"])
    return fit([(lang, np.asarray(c, np.int32)) for lang, c in zip(rows["lang"], rows["codes"], strict=True)])


def language_of(model: LanguageModel, spark: SparkSession, text: str = "text") -> Column:
    """A column of lang_pred and score for each text. Texts that are null or
    have no letters are ``und`` with score 0."""
    held = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return held.value.predict(texts)

    return predict(F.col(text))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every text from its letters.

    Returns doc_id, held_out, lang_pred and score. Learns from the rows of
    ``docs`` that aren't held out; without any labels, all texts are ``und``.
    """
    guess = language_of(learn_languages(docs), docs.sparkSession)
    return docs.select("doc_id", held_out().alias("held_out"), guess.alias("guess")).select("doc_id", "held_out", "guess.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(documents(spark, data_dir))
