"""The search over model settings against fits done one by one.  All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from creditlens.operators import forests, logistic
from creditlens.operators.forests import forest_scorer
from creditlens.operators.logistic import fit_penalized_logistic, fit_together
from creditlens.operators.training import Candidate, forest_pipeline, grid_search, logreg_pipeline, score

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(900, 3)) * [1.0, 40.0, 0.01]
    y = (rng.random(900) < 1 / (1 + np.exp(-(1.5 * X[:, 0] - 0.03 * X[:, 1] - 1)))).astype(int)
    table = pd.DataFrame(X, columns=FEATURES).assign(label=y, fold=np.arange(900) % 3, id=np.arange(900))
    gaps = F.when(F.col("id") % 11 != 0, F.col("b")).alias("b")
    return spark.createDataFrame(table).select("id", "a", gaps, "c", "label", "fold").repartition(5).persist()


def plain_auc(scored):
    """Share of (positive, negative) pairs in the right order, ties counting half."""
    up, down = (np.array([r["risk_score"] for r in scored if r["label"] == side]) for side in (1, 0))
    return np.mean((up[:, None] > down[None, :]) + 0.5 * (up[:, None] == down[None, :]))


def test_fits_solved_together_equal_fits_alone(spark, rows):
    full = rows.where("b IS NOT NULL").withColumn("b", F.col("b") / 40)
    fits = [(0, 0.01, "l1"), (2, 10.0, "l1"), (2, 0.01, "l2")]
    for (part, C, penalty), w in zip(fits, fit_together(full, FEATURES, "label", "fold", fits)):
        alone = fit_penalized_logistic(full.where(F.col("fold") == part), FEATURES, "label", C, penalty)
        assert w == pytest.approx(alone, abs=1e-6)


@pytest.mark.parametrize("family", ["rf", "logreg"])
def test_few_partitions_are_fitted_on_all_cores(spark, rows, monkeypatch, family):
    owner, name, seen = (forests.RandomForestClassifier, "_fit", []) if family == "rf" else (logistic, "fit_penalized_logistic", [])
    fit = getattr(owner, name)

    def watched(*args):
        seen.append(next(a for a in args if hasattr(a, "rdd")).rdd.getNumPartitions())
        return fit(*args)

    monkeypatch.setattr(owner, name, watched)
    params = {"trees": 2, "depth": 2} if family == "rf" else {"C": 1.0, "penalty": "l2"}
    Candidate(family, params).pipeline(FEATURES, "label").fit(rows.coalesce(1))
    assert seen == [spark.sparkContext.defaultParallelism]


def test_unknown_penalty_is_refused(rows):
    with pytest.raises(ValueError, match="penalty"):
        fit_penalized_logistic(rows, FEATURES, "label", penalty="l3")


def test_forest_scores_equal_the_model_at_full_size(spark, rows):
    model = forest_pipeline(FEATURES, "label", trees=7, depth=5).fit(rows)
    vectors = model.transform(rows).select(*FEATURES, vector_to_array("probability")[1].alias("p")).toPandas()
    small, full = forest_scorer(spark, model.stages[-1], [(1, 0), (7, 5)])(vectors[FEATURES].to_numpy())
    assert full == pytest.approx(vectors["p"].to_numpy())
    assert len(set(small)) == 1  # no split: one share for all


def test_limited_forest_is_grown_from_counts_and_survives_saving(spark, tmp_path):
    # made-up rows: class 1 needs both columns, and one of the levels of b is rare
    table = pd.DataFrame({"a": np.arange(3000) % 50 / 7, "b": np.where(np.arange(3000) % 100 == 3, 9.0, np.arange(3000) % 4)})
    table["label"] = ((table["a"] > 3) & (table["b"] > 2)).astype(int)
    rows = spark.createDataFrame(table)
    model = forest_pipeline(["a", "b"], "label", trees=15, depth=6).fit(rows)
    assert isinstance(model.stages[-1], forests.CountedForestModel)
    model.write().save(str(tmp_path / "model"))
    scored = score(PipelineModel.load(str(tmp_path / "model")), rows, ["label"]).collect()
    assert all(r["predicted"] == r["label"] for r in scored)
    assert [r["risk_score"] for r in scored] == [r["risk_score"] for r in score(model, rows, ["label"]).collect()]


def test_ranking_equals_separate_fits(rows):
    candidates = [Candidate("logreg", {"C": C, "penalty": "l2"}) for C in (0.001, 1)] + [Candidate("rf", {"trees": t, "depth": d}) for t, d in ((5, 2), (20, 4))]
    got = {(r["family"], r["params"]): r for r in grid_search(rows, FEATURES, "label", candidates).collect()}
    assert len(got) == 4 and sum(r["is_best"] for r in got.values()) == 2
    for c in candidates[:2]:
        aucs = [plain_auc(score(logreg_pipeline(FEATURES, "label", **c.params).fit(rows.where(F.col("fold") != f)), rows.where(F.col("fold") == f), ["label"]).collect())
                for f in range(3)]
        assert got["logreg", c.params_json]["mean_cv_auc"] == pytest.approx(np.mean(aucs), abs=1e-9)
    assert all(0.75 < r["mean_cv_auc"] < 0.95 for r in got.values())
    for family in ("logreg", "rf"):
        ranked = sorted((r for (f, _), r in got.items() if f == family), key=lambda r: r["rank"])
        assert ranked[0]["is_best"] and ranked[0]["mean_cv_auc"] >= ranked[1]["mean_cv_auc"]


def test_fold_without_a_class_is_left_out(rows):
    one_sided = rows.where("fold != 1 OR label = 0")
    for r in grid_search(one_sided, FEATURES, "label", [Candidate("logreg", {"C": 1, "penalty": "l1"})]).collect():
        assert 0.7 < r["mean_cv_auc"] < 0.95


def test_l1_step_is_exact_for_features_that_nearly_agree():
    rng = np.random.default_rng(8)
    X = rng.normal(size=(500, 4))
    X[:, 1] = X[:, 0] + 1e-3 * X[:, 1]
    h, w, best = X.T @ X, np.array([0.0, 2.0, -1.0, 0.0]), np.array([1.0, 1.5, 0.0, -2.0])
    # the gradient for which ``best`` is the minimum
    g = h @ (w - best) - np.sign(best)
    assert w + logistic._l1_direction(g, h, w) == pytest.approx(best, abs=1e-4)
