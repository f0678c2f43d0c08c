"""Merging ledger and partner files, on rows made up for the tests and on the tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlens.functions.times import time_by_pattern
from creditlens.operators.merging import merged_ledger
from creditlens.plans import feeds

FIELDS = "txn_id long, customer_id long, transaction_amount double, transaction_datetime string, product_category string, channel_id string, pricing_strategy int, memo string"


def row(txn, customer, time="2024-01-02T03:04:05Z", amount=1.0, category="tv"):
    return txn, customer, amount, time, category, "web", 2, None


def test_first_delivery_wins_and_repeats_change_nothing(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    txns = spark.createDataFrame([(*row(1, 10), late), (*row(1, 11, "2024-01-02T03:04:05+03:00", float("nan"), " TV "), early), (*row(2, 12, "soon"), early),
                                  (*row(3, 13, "", category=" "), early)], FIELDS + ", ingested_at timestamp_ntz")
    feed = spark.createDataFrame([("b", 2, *row(1, 20)), ("b", 3, *row(4, 21)), ("a", 9, *row(4, 22, "31/12/2024 23:59")), ("a", 10, *row(None, 23)), ("a", 11, *row(5, 24, "31/02/2024 10:00")),
                                  ("b", 4, *row(2, 25))], "file_name string, line_no long, " + FIELDS)
    rows, aside = merged_ledger(txns, feed)
    expected = {
        (1, "ledger", 11, None, dt.datetime(2024, 1, 2, 0, 4, 5), "tv"), (3, "ledger", 13, 1.0, None, None), (4, "feed", 22, 1.0, dt.datetime(2024, 12, 31, 23, 59), "tv"),
    }
    assert {tuple(r)[:6] for r in rows.collect()} == expected
    assert {(r["reason"], r["txn_id"], r["file_name"], r["line_no"]) for r in aside.collect()} == {
        ("unreadable time", 2, None, None), ("unreadable time", 5, "a", 11), ("no transaction id", None, "a", 10)}
    again, _ = merged_ledger(txns.union(txns), feed.union(feed))
    assert {tuple(r)[:6] for r in again.collect()} == expected and again.count() == 3


def test_times_by_pattern(spark):
    texts = {"31/12/2024 23:59": dt.datetime(2024, 12, 31, 23, 59), "31/12/2024 24:00": None, "1/12/2024 23:59": None, "31/12/2024 23:59 ": None, "30/02/2024 01:00": None, "": None}
    table = spark.createDataFrame([(t,) for t in texts], "t string").select("t", time_by_pattern("t", "dd/MM/yyyy HH:mm").alias("at"))
    assert {r["t"]: r["at"] for r in table.collect()} == texts


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_has_each_transaction_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    merged = feeds.merge_partner_feeds(spark, data_dir)
    ids = spark.read.parquet(f"{data_dir}/txns.parquet").select("txn_id").distinct()
    by_origin = {r["origin"]: r["count"] for r in merged.groupBy("origin").count().collect()}
    assert merged.select("txn_id").distinct().count() == merged.count()
    assert 0.9 * ids.count() < by_origin["ledger"] <= ids.count()
    assert merged.where(F.col("origin") == "feed").join(ids, "txn_id").count() == 0
