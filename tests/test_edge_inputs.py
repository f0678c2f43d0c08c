"""Unusual inputs that must neither be lost nor stop a job."""

from __future__ import annotations

import math

import pytest

from creditlens.operators import rfm
from creditlens.operators.requests import REQUEST_FEATURES, validated
from creditlens.plans import evaluation, feeds

HEADER = "txn_id,customer_id,transaction_amount,transaction_datetime,product_category,channel_id,pricing_strategy,memo"


def test_request_body_is_one_json_object(spark):
    good = "{" + ", ".join(f'"{name}": 1' for name in REQUEST_FEATURES) + "}"
    bodies = {good: True, f" {good}\n": True, good + " junk": False, good + "}": False, good.replace('"', "'"): False,
              f"{good}, {good}": False, f"[{good}]": False, "": False, "{}": False, good[:-1]: False}
    got = validated(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()
    assert {r["body"]: r["valid"] for r in got} == bodies


def test_clustering_takes_the_steps_it_needs_or_fails(spark):
    points = [(i, float(i), 0.0, 0.0, i % 3) for i in range(300)]
    table = spark.createDataFrame(points, "customer_id long, z_recency double, z_frequency double, z_monetary double, _c int")
    settled = rfm._stabilise(table, 3, 300).groupBy("_c").agg({"z_recency": "avg"}).count()
    assert settled == 3
    with pytest.raises(RuntimeError):
        rfm._stabilise(table, 3, 1)


def test_second_run_replaces_the_first_and_spares_its_rows(spark, sf0001):
    first = feeds.csv_sink(spark, sf0001)
    second = feeds.csv_sink(spark, sf0001)
    assert first.count() == second.count() > 0


def test_leaderboard_types_and_session_settings(spark, sf0001):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    assert dict(evaluation.model_leaderboard(spark, sf0001).dtypes)["run_id"] == "bigint"
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before
