"""Live customer features: any cut into batches, and any stop, gives what one pass over the table gives."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from creditlens.operators import customers as cust
from creditlens.operators.rfm import parsed_times
from creditlens.plans import live
from creditlens.streaming import features

SCHEMA = "txn_id long, customer_id long, transaction_amount double, transaction_datetime string, ingested_at timestamp_ntz"


def deliveries(seed=1):
    """Ledger rows made up for the test, in order of arrival, some delivered again; one customer has half of them."""
    rng, start, rows = random.Random(seed), dt.datetime(2024, 5, 1), []
    for i in range(600):
        amount = rng.choice([None, float("nan"), 12.5, 12.5, round(rng.uniform(-50, 900), 2)])
        time = rng.choice([None, "yesterday", f"2024-0{rng.randint(1, 9)}-11T10:00:00+03:00"])
        rows.append((i, rng.choice([1, 1, 1, 2, 3, None]), amount, time, start + dt.timedelta(minutes=i)))
        if rng.random() < 0.2:  # a copy, or the same transaction sent again later
            again = rng.choice(rows)
            rows.append((*again[:4], start + dt.timedelta(minutes=i)) if again[0] != i else again)
    return rows


def expected(spark, rows):
    table = cust.first_deliveries(spark.createDataFrame(rows, SCHEMA))
    times = parsed_times(table).groupBy("customer_id").agg(F.max("utc_time").alias("last_time"))
    return {r[0]: tuple(r)[1:] for r in cust.customer_aggregates(table).join(times, "customer_id").collect()}


def assert_features(found, expected):
    found = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert set(found) == set(expected)
    for key, (total, mean, count, std, last) in expected.items():
        assert found[key][:4] == (pytest.approx(total), pytest.approx(mean), count, pytest.approx(std, abs=1e-9)) and found[key][4] == last


def land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("cuts", [[], [50, 51, 400]], ids=["one batch", "four batches"])
def test_batches_do_not_matter(spark, tmp_path, monkeypatch, cuts):
    monkeypatch.setattr(features, "MERGE_EVERY", 2)
    rows = deliveries()
    for start, end in zip([0, *cuts], [*cuts, len(rows)], strict=True):
        land(spark, rows[start:end], f"{tmp_path}/in")
    assert_features(live.live_customer_features(spark, f"{tmp_path}/in", f"{tmp_path}/out"), expected(spark, rows))


def test_going_on_after_a_stop(spark, tmp_path):
    rows = deliveries(2)
    land(spark, rows[:300], f"{tmp_path}/in")
    assert_features(live.live_customer_features(spark, f"{tmp_path}/in", f"{tmp_path}/out"), expected(spark, rows[:300]))
    land(spark, rows[300:], f"{tmp_path}/in")
    for _ in range(2):  # the second run finds nothing new
        assert_features(live.live_customer_features(spark, f"{tmp_path}/in", f"{tmp_path}/out"), expected(spark, rows))


def test_a_batch_that_runs_again_counts_once(spark, tmp_path, monkeypatch):
    rows, write = deliveries(3), features.summed
    land(spark, rows, f"{tmp_path}/in")

    def stop_after_writing(batch):
        write(batch).write.mode("overwrite").parquet(f"{tmp_path}/out/parts/first=0/last=0")
        raise RuntimeError("stopped")

    monkeypatch.setattr(features, "summed", stop_after_writing)
    with pytest.raises(Exception, match="stopped"):
        live.live_customer_features(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    monkeypatch.setattr(features, "summed", write)
    assert_features(live.live_customer_features(spark, f"{tmp_path}/in", f"{tmp_path}/out"), expected(spark, rows))
