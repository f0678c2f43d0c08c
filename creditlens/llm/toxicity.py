"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams, fitted by FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import documents
from creditlens.llm.labelled import labelled_sample, remainder

#: Features are hashed to 2**HASH_BITS coordinates.
HASH_BITS = 20
#: Most labelled rows used for fitting; more hardly change the weights.
MAX_LABELLED_ROWS = 15_000
#: A document with at least this score counts as toxic.
THRESHOLD = 0.3
KNOWN_WORDS = 500_000
#: First bytes of a word that stand for its inflected forms, short and long ones.
STEMS = (4, 6, 8)


@dataclass(frozen=True)
class SparseWeights:
    """Non-zero coordinates of a fitted model; a few hundred to a few thousand numbers."""

    index: np.ndarray
    weight: np.ndarray
    bias: float


class _WordHashes(dict):
    """64-bit hashes of words, remembered for the first ``KNOWN_WORDS`` different ones."""

    def __missing__(self, word: bytes) -> int:
        value = crc32(word) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF
        if len(self) < KNOWN_WORDS:
            self[word] = value
        return value


def ngram_features(text: str | None, words: dict) -> np.ndarray:
    """Sorted distinct coordinates of a text's words, word pairs, and pairs with one word skipped.

    Words are runs of letters, A-Z lower-cased.  Each also counts by its first ``STEMS`` bytes, so
    that rare inflected forms share a weight.  A null or wordless text has no features.
    """
    letters = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))
    found = (text or "").encode("utf-8", "replace").translate(letters).split()
    one = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    pair = one[:-1] * np.uint64(0xD6E8FEB86659FD93) + one[1:]
    skip = one[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + one[2:]
    stems = {b"~" + word[:n] for word in set(found) for n in STEMS if len(word) >= n or n == STEMS[0]}
    stem = np.fromiter(map(words.__getitem__, stems), np.uint64, len(stems))
    mixed = np.concatenate((one, pair, skip, stem)) * np.uint64(0xFF51AFD7ED558CCD)
    return np.unique((mixed >> np.uint64(64 - HASH_BITS)).astype(np.int32))


def ftrl(rows: list[tuple[np.ndarray, int]], alpha: float = 1.0, beta: float = 1.0, l1: float = 6.0, passes: int = 4) -> SparseWeights:
    """FTRL-proximal logistic regression over binary features.

    Each coordinate has its own learning rate, alpha / (beta + root of its summed squared
    gradients), and stays exactly zero until its accumulated gradient exceeds ``l1``.
    """
    z, n = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)
    bias_z = bias_n = 0.0
    for _ in range(passes):
        for features, label in rows:
            zi, ni = z[features], n[features]
            w = _proximal(zi, ni, alpha, beta, l1)
            bias = -bias_z * alpha / (beta + np.sqrt(bias_n))
            g = _sigmoid(w.sum() + bias) - label
            z[features] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[features] = ni + g * g
            bias_z += g - (np.sqrt(bias_n + g * g) - np.sqrt(bias_n)) / alpha * bias
            bias_n += g * g
    w = _proximal(z, n, alpha, beta, l1)
    used = np.flatnonzero(w)
    return SparseWeights(used.astype(np.int32), w[used], float(-bias_z * alpha / (beta + np.sqrt(bias_n))))


def fit(sample: DataFrame) -> SparseWeights:
    """Fit on a bounded sample with columns ``turn``, ``text`` and ``label``.

    One task sees the sample, in the order of ``turn``; only the non-zero weights come back.
    A sample without a toxic row gives a model that scores everything 0.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, rows = _WordHashes(), []
        for batch in batches:
            rows += [(turn, ngram_features(text, words), label) for turn, text, label in
                     zip(batch["turn"], batch["text"], batch["label"], strict=True)]
        rows.sort(key=lambda row: row[0])
        if any(label for *_, label in rows):
            model = ftrl([(features, label) for _, features, label in rows])
            yield pd.DataFrame({"i": [-1, *model.index.tolist()], "w": [model.bias, *model.weight.tolist()]})

    found = sample.repartition(1).mapInPandas(run, "i int, w double").toPandas().sort_values("i")
    if found.empty:
        return SparseWeights(np.zeros(0, np.int32), np.zeros(0), -np.inf)
    return SparseWeights(found["i"].to_numpy()[1:], found["w"].to_numpy()[1:], float(found["w"].iloc[0]))


def score(text: Column, model: SparseWeights) -> Column:
    """Probability of the toxic class for a text column; null and empty texts get the bias alone."""
    words = _WordHashes()  # stays with the task: filled there, sent empty

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        dense = np.zeros(1 << HASH_BITS)
        dense[model.index] = model.weight
        return pd.Series([_sigmoid(dense[ngram_features(t, words)].sum() + model.bias) for t in texts], dtype="float64")

    return run(text)


def fitted_on(docs: DataFrame, labels: DataFrame) -> SparseWeights:
    """Model learned from labelled documents outside the held-out quarter (CRC remainder 2 of 4)."""
    return fit(labelled_sample(docs, labels, "toxic", remainder("doc_id", 4) != 2, MAX_LABELLED_ROWS))


def without_toxic(docs: DataFrame, model: SparseWeights, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    return docs.where(score(F.col("text"), model) < threshold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity job: score and decision for every document, with the held-out ones marked.

    Null ids are scored too and never count as held out; extra columns are ignored; repeated
    rows are scored each; an empty table gives an empty one.
    """
    docs = documents(spark, data_dir)
    model = fitted_on(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.select(
        "doc_id",
        F.coalesce(remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        score(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _proximal(z: np.ndarray, n: np.ndarray, alpha: float, beta: float, l1: float) -> np.ndarray:
    return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) * alpha / (beta + np.sqrt(n)))


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-x))) if x > -500 else 0.0
