"""Isotonic calibration against the min-max formula, which needs no pooling.  All scores are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from creditlens.operators import calibration
from creditlens.plans import evaluation

GROUPS = ["run_id", "family"]


def formula(rows):
    """Best rising rates: at each score, the largest over starts of the smallest mean over ends."""
    by_score = {}
    for score, label in rows:
        n, events = by_score.get(score, (0, 0))
        by_score[score] = n + 1, events + (label == 1)
    order = sorted(by_score)

    def mean(a, b):
        return sum(by_score[s][1] for s in order[a : b + 1]) / sum(by_score[s][0] for s in order[a : b + 1])

    return {s: max(min(mean(a, b) for b in range(i, len(order))) for a in range(i + 1)) for i, s in enumerate(order)}


def test_equals_the_formula(spark):
    rng = random.Random(2)
    rows = [(run, family, score := round(rng.random(), 2), int(rng.random() < score * score), rng.random()) for run in (1, 2) for family in ("rf", "logreg")
            for _ in range(150)]
    rows += [(3, "rf", 0.5, 1, 0.0), (3, "rf", 0.5, 0, 0.0), (4, "rf", float("nan"), 1, 0.0), (4, "rf", None, 0, 0.0)]
    table = spark.createDataFrame(rows, "run_id long, family string, score double, label int, low double").repartition(6)
    fitted = calibration.fit(table, GROUPS, "score", "label")
    got = calibration.apply(table, fitted, GROUPS, "score").collect()
    assert len(got) == len(rows)
    for group in {r[:2] for r in rows}:
        expected = formula([(r[2], r[3]) for r in rows if r[:2] == group and r[2] is not None and r[2] == r[2]])
        for r in got:
            if (r["run_id"], r["family"]) == group:
                assert r["calibrated_score"] == (pytest.approx(expected[r["score"]]) if r["score"] in expected else None)


def test_new_scores_lie_between_known_ones(spark):
    known = spark.createDataFrame([(1, "a", 0.2, 0), (1, "a", 0.4, 0), (1, "a", 0.6, 1)], "run_id long, family string, score double, label int")
    new = spark.createDataFrame([(1, "a", s) for s in (0.0, 0.3, 0.5, 0.9)] + [(2, "a", 0.5)], "run_id long, family string, score double")
    got = calibration.apply(new, calibration.fit(known, GROUPS, "score", "label"), GROUPS, "score").orderBy("run_id", "score").collect()
    assert [r["calibrated_score"] for r in got] == [0.0, 0.0, pytest.approx(0.5), 1.0, None]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_keeps_the_sum_and_lowers_the_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = evaluation.calibrated_scores(spark, data_dir)
    table = spark.read.parquet(f"{data_dir}/holdout_scores.parquet").where(~F.isnan("risk_score"))
    assert scores.count() == table.count()
    labels = table.select(*GROUPS, "customer_id", "label").distinct()
    joined = scores.join(labels, [*GROUPS, "customer_id"]).withColumn("event", (F.col("label") == 1).cast("int"))
    for r in joined.groupBy(*GROUPS).agg(
        F.sum("calibrated_score").alias("mass"), F.sum("event").alias("events"), F.min("calibrated_score").alias("low"), F.max("calibrated_score").alias("high"),
        F.sum((F.col("calibrated_score") - F.col("event")) ** 2).alias("after"), F.sum((F.col("risk_score") - F.col("event")) ** 2).alias("before"),
    ).collect():
        assert r["mass"] == pytest.approx(r["events"]) and 0 <= r["low"] <= r["high"] <= 1 and r["after"] <= r["before"] + 1e-9
