"""Encoded Weight of Evidence, scorecard points and label migration, against values worked out separately."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from creditlens.plans import monitoring, scorecard, training
from creditlens.workspace import output_path


def evidence(bins: list, targets: list[int]) -> dict:
    """Weight of Evidence of each bin, from the bin and the 0/1 target of every row."""
    ones = Counter(b for b, y in zip(bins, targets, strict=True) if y)
    zeros = Counter(b for b, y in zip(bins, targets, strict=True) if not y)
    out = {}
    for b in set(bins):
        half = 0.0 if ones[b] and zeros[b] else 0.5
        out[b] = math.log((ones[b] + half) / sum(ones.values()) * sum(zeros.values()) / (zeros[b] + half))
    return out


def test_scorecard_points_minimise_the_penalised_loss(spark, sf0001):
    card = scorecard.scorecard(spark, sf0001).toPandas()
    scored = spark.read.parquet(output_path(spark, sf0001, "scorecard", "customers"))
    rows = scored.join(training.split_customers(spark, sf0001), training.KEY).toPandas()
    assert len(rows) == rows[training.KEY].nunique() == scored.count()
    assert (card["points"] - card["weight"] * card["woe"]).abs().max() < 1e-12
    features = sorted(card["feature"].unique())
    assert (rows[features].sum(axis=1) + card["intercept"][0] - rows["log_odds"]).abs().max() < 1e-9
    assert (1 / (1 + (-rows["log_odds"]).map(math.exp)) - rows["risk_score"]).abs().max() < 1e-9

    train = rows[rows["split"] == "train"]
    error = train["risk_score"] - train[training.LABEL]
    assert abs(error.sum() + card["intercept"][0]) < 1e-5  # the intercept is penalised like every weight
    for feature, own in card.groupby("feature"):
        assert own["n_event"].sum() == train[training.LABEL].sum()
        assert own["n_event"].sum() + own["n_nonevent"].sum() == len(train)
        # the derivative by the feature's weight, times that weight
        assert abs((error * train[feature]).sum() + own["weight"].iloc[0] ** 2) < 1e-5


def test_migration_follows_customers_between_two_moments(spark, tmp_path):
    visits = {c: [(day, 1000.0) for day in range(c, 201, 10)] for c in (1, 2, 3)}
    visits |= {c: [(day, 100.0) for day in range(c, 201, 20)] for c in (4, 5, 6)}
    visits |= {7: [(5, 10.0)], 8: [(5, 10.0)], 9: [(5, 10.0), *((day, 1000.0) for day in range(180, 200))], 10: [(190, 10.0)]}
    start = dt.datetime(2024, 1, 1, 12)
    ledger = [(n, c, str(start + dt.timedelta(days=day)), amount, start + dt.timedelta(days=day))
              for n, (c, day, amount) in enumerate((c, *v) for c, own in visits.items() for v in own)]
    spark.createDataFrame(
        ledger, "txn_id long, customer_id long, transaction_datetime string, transaction_amount double, ingested_at timestamp_ntz"
    ).write.parquet(f"{tmp_path}/txns.parquet")
    spark.createDataFrame([(c,) for c in (*visits, 11)], "customer_id long").write.parquet(f"{tmp_path}/customer_profiles.parquet")

    got = {r["customer_id"]: r for r in monitoring.risk_migration(spark, str(tmp_path), days=90).collect()}
    assert set(got) == {*visits, 11}
    end = max(day for own in visits.values() for day, _ in own)
    for when, last in (("before", end - 90), ("after", end)):
        latest = max(day for own in visits.values() for day, _ in own if day <= last)
        for c, own in visits.items():
            seen = [v for v in own if v[0] <= last]
            expected = (latest + 1 - max(day for day, _ in seen), len(seen), sum(a for _, a in seen)) if seen else (None, None, None)
            assert tuple(got[c][f"{part}_{when}"] for part in ("recency", "frequency", "monetary")) == expected, (c, when)
    assert {c for c, r in got.items() if r["high_risk_before"]} == {7, 8, 9}
    assert {c for c, r in got.items() if r["high_risk_after"]} == {7, 8}
    counts = spark.read.parquet(output_path(spark, str(tmp_path), "monitoring", "risk_migration_counts")).collect()
    assert {tuple(r) for r in counts} == {(0, 0, 8), (1, 1, 2), (1, 0, 1)}
