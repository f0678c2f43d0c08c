"""Streaming scores across stops, and explanations of scores.  Models and rows are made up for the tests."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest

from creditlens.functions.times import parse_time
from creditlens.operators.explain import contributions
from creditlens.operators.requests import REQUEST_FEATURES, validated
from creditlens.operators.training import forest_pipeline, logreg_pipeline, score
from creditlens.plans.scoring import score_requests
from creditlens.streaming.scorer import run_stream_scoring


def model_of(spark, pipeline, features, **settings):
    rng = np.random.default_rng(3)
    table = pd.DataFrame(rng.normal(size=(300, len(features))), columns=list(features))
    table["label"] = (table.iloc[:, 0] * table.iloc[:, 1] + table.iloc[:, 2] > 0.3).astype(int)
    return pipeline(list(features), "label", **settings).fit(spark.createDataFrame(table))


def test_a_stop_between_write_and_commit_neither_loses_nor_repeats(spark, sf0001, tmp_path):
    model = model_of(spark, logreg_pipeline, REQUEST_FEATURES)
    requests = spark.read.parquet(f"{sf0001}/score_requests.parquet")
    source, out = str(tmp_path / "requests"), str(tmp_path / "out")
    requests.where("request_id % 2 = 0").repartition(2).write.parquet(source)
    run_stream_scoring(spark, model, source, out)
    # as if the job had been stopped after writing its last batch and before noting that
    commits = tmp_path / "out" / "checkpoint" / "commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    assert last >= 1
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)
    requests.where("request_id % 2 = 1").repartition(1).write.mode("append").parquet(source)
    got = run_stream_scoring(spark, model, source, out)
    for streamed, batch in zip(got, score_requests(model, requests)):
        batch = batch.select(*streamed.columns)
        assert streamed.count() == batch.count() > 0
        assert streamed.exceptAll(batch).count() == 0


@pytest.mark.parametrize("pipeline,settings", [(logreg_pipeline, {}), (forest_pipeline, {"trees": 5, "depth": 4})], ids=["linear", "forest"])
def test_contributions_equal_the_average_over_all_orders(spark, pipeline, settings):
    features = ["a", "b", "c", "d"]
    model = model_of(spark, pipeline, features, **settings)
    fill = model.stages[0].getOrDefault("medians")
    rows = [(1, 0.5, -1.0, 2.0, 0.1), (2, 0.5, None, 2.0, 0.1), (3, None, None, None, None), (4, 1.0, 1.0, fill[2], -3.0), (5, 0.5, -1.0, 2.0, 0.1)]
    schema = "id long, a double, b double, c double, d double"
    got = {}
    for r in contributions(model, spark.createDataFrame(rows, schema), "id", features).collect():
        got.setdefault(r["id"], {})[r["feature"]] = r
    assert {i: len(x) for i, x in got.items()} == dict.fromkeys(range(1, 6), 4)

    sets = [s for n in range(5) for s in itertools.combinations(range(4), n)]
    partial = [(16 * i + k, *(row[1 + j] if j in s else None for j in range(4))) for i, row in enumerate(rows) for k, s in enumerate(sets)]
    scores = {r["id"]: r["risk_score"] for r in score(model, spark.createDataFrame(partial, schema), ["id"]).collect()}
    for i, row in enumerate(rows):
        value = {frozenset(s): scores[16 * i + k] for k, s in enumerate(sets)}
        for j, f in enumerate(features):
            steps = [value[frozenset(o[: o.index(j) + 1])] - value[frozenset(o[: o.index(j)])] for o in itertools.permutations(range(4))]
            r = got[row[0]][f]
            assert r["contribution"] == pytest.approx(np.mean(steps), abs=1e-12) and r["feature_value"] == row[1 + j]
            assert r["base_score"] == value[frozenset()]
        whole = sum(r["contribution"] for r in got[row[0]].values())
        assert math.isclose(whole + r["base_score"], r["risk_score"], abs_tol=1e-12)
    assert got[2]["b"]["contribution"] == got[4]["c"]["contribution"] == 0
    assert [r["contribution"] for r in got[1].values()] == [r["contribution"] for r in got[5].values()]


def test_rows_are_not_multiplied_to_explain_them(spark):
    model = model_of(spark, logreg_pipeline, REQUEST_FEATURES)
    rows = spark.range(50).selectExpr("id", *(f"rand({i}) AS {f}" for i, f in enumerate(REQUEST_FEATURES)))
    plan = contributions(model, rows, "id", list(REQUEST_FEATURES))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1 and "Aggregate" not in plan


def test_a_request_body_is_parsed_once(spark):
    plan = validated(spark.createDataFrame([("{}",)], "body string"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_time_text_that_a_cast_would_take_is_refused(spark):
    good = ["2024-02-29", "2024-02-29T23:59:59", "2024-02-29 23:59:59Z", "2024-02-29 23:59:59-03:30"]
    bad = ["2024-02-9 ", " 2024-2-9 ", "2023-02-29", "2024-02-29T23:59:60", "2024-02-29T23:59:5 ", "2024-02-29 23:59:59+3:300", "2024-02-29 23:59:59z", "2024-02-29Z"]
    read = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", parse_time("t").alias("p")).collect()
    assert [r["t"] for r in read if r["p"]["parse_ok"]] == good
    assert {str(r["p"]["utc_time"]) for r in read if r["t"].endswith("-03:30")} == {"2024-03-01 03:29:59"}
