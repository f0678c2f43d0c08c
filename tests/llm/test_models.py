"""Held-out accuracy of the learned scores, exact search against brute force, and mixture properties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.llm import mixing, quality, topk, toxicity


@pytest.mark.parametrize("job,label,least", [(toxicity.toxicity_scores, "toxic", 0.93), (quality.quality_scores, "quality", 0.97)],
                         ids=["toxicity", "quality"])
def test_held_out_accuracy(spark, sf001, job, label, least):
    scored = job(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("label")).cast("int"))).first()[0]
    assert right >= least
    assert scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0


def test_models_without_labels(spark):
    none = spark.createDataFrame([], "turn long, text string, label int")
    texts = spark.createDataFrame([("a b",), (None,), ("",)], "text string")
    assert [r[0] for r in texts.select(toxicity.score(F.col("text"), toxicity.fit(none))).collect()] == [0.0] * 3
    assert [r[0] for r in texts.select(quality.score(F.col("text"), quality.fit(none))).collect()] == [0.5] * 3


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {int(i): rng.integers(-90, 90, 12).tolist() for i in rng.permutation(700)}
    vectors |= {i: vectors[1] for i in range(700, 740)}  # many ties
    table = spark.createDataFrame([*vectors.items(), (None, [1] * 12), (900, None)], "vec_id long, vector array<long>")
    got = {}
    for r in topk.search(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    expected = {q: sorted(((i, int(np.dot(v, vectors[q]))) for i, v in vectors.items() if i != q), key=lambda x: (-x[1], x[0]))[:5]
                for q in vectors if q % 50 == 0}
    assert got == expected
    assert topk.search(table.limit(0), table).count() == 0


def test_unusable_vectors_are_left_out(spark):
    rows = [([0.5, -0.001],), ([float("nan"), 1.0],), ([None, 1.0],), (None,), ([float("inf"), 1.0],)]
    got = [r[0] for r in spark.createDataFrame(rows, "v array<float>").select(topk.scaled(F.col("v"))).collect()]
    assert got == [[128, -1], None, None, None, None]


def corpus(spark):
    rows = [(i, "w " * (1 + i % 7), "big") for i in range(3000)] + [(i, "w " * 5, "small") for i in range(3000, 3300)]
    rows += [(4000, None, "silent"), (4001, "", "silent"), (4002, "a b", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("of", F.lit(1)).withColumn("block", F.lit(2))


def test_mixture_keeps_all_documents_and_the_repetition_limit(spark):
    read = mixing.mix(corpus(spark), max_repeats=3.0).toPandas()
    assert read.doc_id.nunique() == 3303 and not read.duplicated(["doc_id", "epoch"]).any()
    tokens = read.groupby(read.source.fillna("none")).n_tokens.sum()
    assert tokens["big"] == sum(1 + i % 7 for i in range(3000))
    assert 1500 < tokens["small"] <= 4500
    early = read[read.place < 0.5].groupby("source").n_tokens.sum()
    assert abs(early["small"] / early["big"] - tokens["small"] / tokens["big"]) < 0.03
    assert mixing.mix(corpus(spark).limit(0)).count() == 0


def test_temperature_meets_its_target(spark):
    totals = spark.createDataFrame([("a", 8000), ("b", 1000), ("c", 500)], "source string, tokens long")
    exponent = mixing.temperature(totals, max_repeats=4.0)
    assert exponent == pytest.approx(1 - np.log(4) / np.log(16), abs=1e-4)
    weights = np.array([8000, 1000, 500]) ** mixing.temperature(totals, entropy=0.9)
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() / np.log(3) == pytest.approx(0.9, abs=1e-3)


def test_repetition_limit_holds_beside_an_entropy(spark):
    rows = [(i, "word " * 50, "large") for i in range(60)] + [(99, "alone", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mixing.mix(docs, max_repeats=2.0, entropy=1.0).where("source = 'tiny'").count() == 2
    assert mixing.mix(docs, max_repeats=None, entropy=1.0).where("source = 'tiny'").count() > 100
