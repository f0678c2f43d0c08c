"""Properties of the jobs whose result depends on a fit, checked by brute force or exact round trip."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditlens.operators import customers as cust
from creditlens.operators import rfm
from creditlens.operators.logistic import fit_penalized_logistic
from creditlens.operators.requests import validated
from creditlens.operators.training import stratified_split
from creditlens.plans import feeds, labels, ledger, scoring

TXN_SCHEMA = "txn_id bigint, customer_id bigint, transaction_amount double, transaction_datetime string, " \
             "ingested_at timestamp_ntz"


def _t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


# ---------------------------------------------------------------- per-customer aggregates

def test_customer_aggregates_small_table(spark):
    rows = [
        (1, 1, 100.0, "2024-01-01T10:00:00Z", _t("2024-01-02 00:00:00")),
        (2, 1, 200.0, "2024-01-02T10:00:00Z", _t("2024-01-01 00:00:00")),
        (3, 1, float("nan"), "2024-01-03T10:00:00Z", _t("2024-01-03 00:00:00")),
        (4, 2, -50.0, "2024-01-01 09:00:00", _t("2024-01-01 00:00:00")),
        (5, 2, None, "junk", _t("2024-01-05 00:00:00")),
        (6, None, 7.0, "2024-01-01T00:00:00Z", _t("2024-01-01 00:00:00")),
    ]
    df = spark.createDataFrame(rows, TXN_SCHEMA)
    got = {r["customer_id"]: r for r in cust.customer_aggregates(df).collect()}
    assert set(got) == {1, 2}
    assert got[1]["total_amount"] == 300.0 and got[1]["avg_amount"] == 150.0
    assert got[1]["transaction_count"] == 2
    assert math.isclose(got[1]["std_amount"], np.std([100.0, 200.0], ddof=1))
    assert got[2]["total_amount"] == -50.0 and got[2]["transaction_count"] == 1 and got[2]["std_amount"] is None

    feats = {r["customer_id"]: r for r in cust.customer_features(df).collect()}
    # first delivered row, not the earliest event time
    assert feats[1]["txn_id"] == 2
    assert feats[None]["total_amount"] is None and feats[None]["txn_id"] == 6


# ---------------------------------------------------------------- proxy label

def test_rfm_label_small_table(spark):
    rows = [
        (1, 1, 100.0, "2024-01-01T10:00:00Z", _t("2024-01-01 11:00:00")),
        (2, 1, 150.0, "2024-01-20T10:00:00Z", _t("2024-01-20 11:00:00")),
        (3, 2, 5.0, "2023-10-01T10:00:00Z", _t("2023-10-01 11:00:00")),
        (4, 3, 900.0, "2024-01-15T10:00:00Z", _t("2024-01-15 11:00:00")),
    ]
    df = spark.createDataFrame(rows, TXN_SCHEMA)
    kept, _ = rfm.split_strict(df)
    metrics = rfm.rfm_metrics(kept, snapshot=dt.datetime(2024, 2, 1))
    got = {r["customer_id"]: r for r in metrics.collect()}
    assert got[1]["recency"] == 11 and got[1]["frequency"] == 2 and got[1]["monetary"] == 250.0
    clusters = rfm.kmeans_clusters(rfm.rfm_standardized(metrics), k=2, seed=0)
    flags = rfm.flag_high_risk_cluster(clusters).collect()
    assert {r["is_high_risk"] for r in flags} <= {0, 1}
    assert sum(r["is_high_risk"] for r in flags) >= 1
    # the long-inactive small spender is the riskiest
    assert {r["customer_id"]: r["is_high_risk"] for r in flags}[2] == 1


@pytest.fixture(scope="module")
def labelling(spark, sf001):
    return labels.run_labelling(spark, sf001)


def test_kmeans_is_a_stable_partition(labelling):
    pts = labelling.clusters.toPandas()
    z = pts[["z_recency", "z_frequency", "z_monetary"]].to_numpy()
    ks = sorted(pts["cluster"].unique())
    assert ks == [0, 1, 2]
    centres = np.array([z[pts["cluster"] == k].mean(axis=0) for k in ks])
    d = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(z)), pts["cluster"].to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    risk = centres[:, 0] - centres[:, 1] - centres[:, 2]
    assert list(np.argsort(-risk, kind="stable")) == ks


def test_exactly_one_cluster_flagged_and_every_profile_labelled(spark, sf001, labelling):
    centres = labelling.centres.collect()
    assert sum(bool(r["is_high_risk"]) for r in centres) == 1
    lab = labelling.labelled
    profiles = spark.read.parquet(f"{sf001}/customer_profiles.parquet")
    assert lab.count() == profiles.count() == lab.select("customer_id").distinct().count()
    assert lab.where(F.col("is_high_risk").isNull()).count() == 0


def test_kmeans_ignores_input_layout(spark, sf001):
    z = labels.rfm_standardized(spark, sf001).cache()
    a = rfm.kmeans_clusters(z).select("customer_id", "cluster")
    b = rfm.kmeans_clusters(z.repartition(7)).select("customer_id", "cluster")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


# ---------------------------------------------------------------- CSV sink round trip

@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_csv_sink_round_trip_is_exact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    back = feeds.csv_sink(spark, data_dir)
    want = ledger.customer_feature_rows(spark, data_dir)
    assert back.schema.simpleString() == want.schema.simpleString()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


# ---------------------------------------------------------------- Weight of Evidence

def _woe_by_hand(pdf: pd.DataFrame, feature: str) -> dict[str, float]:
    n1_tot, n0_tot = int((pdf.y == 1).sum()), int((pdf.y == 0).sum())
    out = {}
    keys = pdf[feature].map(lambda v: "null" if v is None or (isinstance(v, float) and math.isnan(v)) else v)
    for k, g in pdf.groupby(keys, dropna=False):
        n1, n0 = float((g.y == 1).sum()), float((g.y == 0).sum())
        if n1 == 0 or n0 == 0:
            n1, n0 = n1 + 0.5, n0 + 0.5
        out[str(k)] = math.log((n1 / n1_tot) / (n0 / n0_tot))
    return out


# ---------------------------------------------------------------- request validation

def test_validate_requests_bodies(spark):
    full = ('{"total_amount": 1, "avg_amount": "2.5", "transaction_count": 3, "std_amount": 0.5, '
            '"transaction_hour": 10, "transaction_day": 2, "transaction_month": 1, "transaction_year": 2025')
    # request bodies made up for the test
    bodies = [
        (1, full + "}"),
        (2, full + ', "extra": "x"}'),
        (3, full.replace('"avg_amount": "2.5"', '"avg_amount": null') + "}"),
        (4, full.replace('"avg_amount": "2.5"', '"avg_amount": "abc"') + "}"),
        (5, full[:40]),
        (6, "[1, 2]"),
        (7, ""),
        (8, full.replace('"transaction_year": 2025', '"other": 1') + "}"),
    ]
    out = {r["request_id"]: r for r in validated(spark.createDataFrame(bodies, "request_id long, body string"))
           .withColumnRenamed("valid", "ok").collect()}
    assert out[1]["ok"] and out[1]["avg_amount"] == 2.5 and out[1]["transaction_year"] == 2025.0
    assert out[2]["ok"]
    assert not out[3]["ok"] and out[3]["errors"] == "avg_amount"
    assert not out[4]["ok"] and out[4]["errors"] == "avg_amount"
    assert not out[5]["ok"] and not out[6]["ok"] and not out[7]["ok"]
    assert out[8]["errors"] == "transaction_year" and out[8]["total_amount"] is None


# ---------------------------------------------------------------- splits

def test_stratified_split_quotas_and_layout(spark):
    rows = [(i, 1 if i % 10 == 0 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "customer_id long, label int")
    a = stratified_split(df, "label", "customer_id")
    counts = {(r["label"], r["split"]): r["count"] for r in a.groupBy("label", "split").count().collect()}
    assert counts[(1, "test")] == 20 and counts[(0, "test")] == 180
    folds = [r["count"] for r in a.where("split = 'train'").groupBy("fold").count().collect()]
    assert max(folds) - min(folds) <= 1 and sum(folds) == 800
    b = stratified_split(df.repartition(5), "label", "customer_id")
    assert a.exceptAll(b).count() == 0


# ---------------------------------------------------------------- logistic regression

@pytest.mark.parametrize("penalty", ["l2", "l1"])
def test_penalized_logistic_meets_optimality(spark, penalty):
    rng = np.random.default_rng(11)
    X = rng.normal(size=(500, 3))
    y = (rng.random(500) < 1 / (1 + np.exp(-(X @ np.array([1.5, -1.0, 0.0]) + 0.3)))).astype(float)
    pdf = pd.DataFrame(X, columns=["a", "b", "c"]).assign(y=y)
    C = 0.05
    w = fit_penalized_logistic(spark.createDataFrame(pdf), ["a", "b", "c"], "y", C=C, penalty=penalty)
    Xb = np.hstack([X, np.ones((500, 1))])
    p = 1 / (1 + np.exp(-(Xb @ w)))
    g = C * Xb.T @ (p - y)
    if penalty == "l2":
        assert np.max(np.abs(g + w)) < 1e-6
    else:
        nz = np.abs(w) > 1e-10
        assert np.max(np.abs(g[nz] + np.sign(w[nz])), initial=0.0) < 1e-6
        assert np.all(np.abs(g[~nz]) <= 1 + 1e-6)


# ---------------------------------------------------------------- scoring

def test_stream_scores_equal_batch_scores(spark, sf0001):
    batch = scoring.batch_score(spark, sf0001).select("request_id", "received_at", "risk_score", "predicted")
    stream = scoring.stream_score(spark, sf0001).select("request_id", "received_at", "risk_score", "predicted")
    assert batch.count() > 0
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0
