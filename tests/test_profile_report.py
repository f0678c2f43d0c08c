"""The profile report says the same as its sections computed one by one, from few passes over the ledger."""

from __future__ import annotations

import math

import pytest

from creditlens.operators import profiling as prof
from creditlens.operators.ranks import number_counts
from creditlens.plans import report

#: Made-up rows: repeats, missing and constant numbers, and a column without any.
ROWS = [(1, 2.0, None, "a"), (1, 2.0, None, "a"), (2, math.nan, None, None), (None, -7.5, None, ""), (2, 900.0, None, "a"), (3, 2.5, None, "b"), (3, 3.0, None, "B")]
SCHEMA = "few int, amount double, none double, word string"
NUMBERS = ["few", "amount", "none"]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("rows", [ROWS, ROWS[2:3], []], ids=["odd rows", "one row", "no rows"])
def test_shared_passes_change_nothing(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    known, counts = prof.totals(df, NUMBERS), number_counts(df, NUMBERS)
    assert prof.quartiles(df, NUMBERS, counts=counts) == prof.quartiles(df, NUMBERS)
    for alone, shared in (
        (prof.overview(df), prof.overview(df, known)),
        (prof.missing_report(df), prof.missing_report(df, known)),
        (prof.numeric_summary(df, NUMBERS), prof.numeric_summary(df, NUMBERS, known=known)),
        (prof.correlation_matrix(df, NUMBERS), prof.correlation_matrix(df, NUMBERS, known)),
        (prof.histogram(df, NUMBERS), prof.histogram(df, NUMBERS, known=known, counts=counts)),
        (prof.box_stats(df, NUMBERS), prof.box_stats(df, NUMBERS, counts=counts)),
    ):
        assert alone.columns == shared.columns and rows_of(alone) == rows_of(shared)


def test_counts_of_repeated_and_missing_values(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    counts = number_counts(df, NUMBERS)
    bins = prof.histogram(df, NUMBERS, known=prof.totals(df, NUMBERS), counts=counts).where("count > 0")
    assert {tuple(r) for r in bins.select("column_name", "bin", "count").collect()} == {
        ("few", 1, 2), ("few", 16, 2), ("few", 30, 2), ("amount", 1, 5), ("amount", 30, 1)}
    box = {r["column_name"]: r["n_outliers"] for r in prof.box_stats(df, NUMBERS, counts=counts).collect()}
    assert box == {"few": 0, "amount": 2, "none": 0}


def test_report_does_not_read_the_ledger_again(spark, sf0001, monkeypatch):
    passes = []
    for name in ("_presence", "_moments", "_pairs"):
        monkeypatch.setattr(prof, name, lambda *a, f=getattr(prof, name), name=name: passes.append(name) or f(*a))
    found = report.profile_report(spark, sf0001)
    assert sorted(passes) == ["_moments", "_pairs", "_presence"]
    assert not any("txns.parquet" in path for path in found.inputFiles()) and found.count() == 17
