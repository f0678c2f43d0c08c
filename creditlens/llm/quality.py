"""Text quality by nearest-neighbour voting among labelled latent-semantic vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import documents
from creditlens.llm.labelled import labelled_sample, remainder

#: Most labelled documents that vote; their vectors take MAX_LABELLED_ROWS * DIMENSIONS * 4 bytes (512 KB).
MAX_LABELLED_ROWS = 4_000
DIMENSIONS = 32
NEIGHBOURS = 15
#: Neighbour weights are the cosine to this power, so close neighbours outvote far ones.
SHARPNESS = 4
#: Texts compared with all labelled vectors in one product.
BLOCK_ROWS = 256
#: Character classes whose triples are the terms; letters that are not A-Z form class 0.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\x0b\x0c", b".,;:", b"!?", b"|", b"$*#&%@~^", b"'\"()[]{}<>", b"-_/\\+=`")
TERMS = (len(CLASSES) + 1) ** 3 + 1


@dataclass(frozen=True)
class Voters:
    """Term weights, projection to the latent space, and the labelled vectors with their labels."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def terms(text: str | None) -> np.ndarray:
    """Root relative frequencies of a text's surface terms.

    Terms are triples of character classes over the whole text, which show how it is written in
    any language, and immediate repetitions of a word.  A null or empty text has none.
    """
    raw = (text or "").encode("utf-8", "replace")
    table = np.zeros(256, np.int32)
    for k, members in enumerate(CLASSES, 1):
        table[list(members)] = k
    base, kind = len(CLASSES) + 1, table[np.frombuffer(raw, np.uint8)]
    counts = np.zeros(TERMS, np.float32)
    if len(kind) > 2:
        counts[:-1] = np.bincount((kind[:-2] * base + kind[1:-1]) * base + kind[2:], minlength=TERMS - 1)
    words = raw.split()
    counts[-1] = sum(map(eq, words, words[1:]))
    return np.sqrt(counts / max(counts.sum(), 1))


def fit(sample: DataFrame) -> Voters:
    """Latent space and voters from a bounded sample with columns ``turn``, ``text`` and ``label``.

    Terms are counted where the texts are; ``MAX_LABELLED_ROWS`` short vectors reach one task,
    which weighs terms by rarity and keeps the leading singular directions.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"turn": batch["turn"], "label": batch["label"],
                                "terms": [terms(t).astype("<f4").tobytes() for t in batch["text"]]})

    rows = sample.mapInPandas(count, "turn long, label int, terms binary").toPandas().sort_values("turn")
    if rows.empty:
        return Voters(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32))
    counts = np.frombuffer(b"".join(rows["terms"]), "<f4").reshape(-1, TERMS)
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    weighted = _unit(counts * weights)
    # singular directions from the small term-by-term product, so memory does not grow with the sample
    values, directions = np.linalg.eigh(weighted.T @ weighted)
    projection = directions[:, np.argsort(-values)[:DIMENSIONS]].astype(np.float32)
    return Voters(weights, projection, _unit(weighted @ projection), rows["label"].to_numpy(np.float32))


def vote(texts: pd.Series, voters: Voters) -> np.ndarray:
    """Share of label 1 among each text's nearest labelled vectors, weighted by cosine.

    All cosines are computed.  Without a neighbour of positive cosine (empty texts), the share of
    label 1 among all voters is given; without voters, 0.5.
    """
    out = np.full(len(texts), voters.labels.mean() if len(voters.labels) else 0.5)
    k = min(NEIGHBOURS, len(voters.labels))
    for at in range(0, len(texts) if k else 0, BLOCK_ROWS):
        counts = np.array([terms(t) for t in texts.iloc[at : at + BLOCK_ROWS]])
        cosine = _unit(_unit(counts * voters.weights) @ voters.projection) @ voters.vectors.T
        nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.take_along_axis(cosine, nearest, 1).clip(0) ** SHARPNESS
        total = weight.sum(1)
        share = (weight * voters.labels[nearest]).sum(1) / np.maximum(total, 1e-12)
        out[at : at + BLOCK_ROWS] = np.where(total > 0, share.clip(0, 1), out[at : at + BLOCK_ROWS])
    return out


def score(text: Column, voters: Voters) -> Column:
    """``vote`` over a text column."""

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(vote(texts, voters), dtype="float64")

    return run(text)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality job: score and decision for every document; a third of the ids (CRC remainder 1 of 3) is held out.

    Null ids are scored too and never count as held out; extra columns are ignored; repeated rows
    are scored each; an empty table gives an empty one.
    """
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    voters = fit(labelled_sample(docs, labels, "quality", remainder("doc_id", 3) != 1, MAX_LABELLED_ROWS))
    return docs.select(
        "doc_id",
        F.coalesce(remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        score(F.col("text"), voters).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
