"""Nearest-neighbour imputation against a comparison of all rows with all rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from creditlens.operators import neighbours
from creditlens.plans import profiles

COLUMNS = ("kyc_level", "monthly_income", "age")


def all_pairs(rows, k=5):
    """Expected values of (id, block, level, income, age) rows."""
    means = []
    for j in range(3):
        present = [r[2 + j] for r in rows if r[2 + j] is not None]
        means.append(sum(present) / len(present) if present else None)
    out = []
    for row in rows:
        filled = []
        for j in range(3):
            if row[2 + j] is not None:
                filled.append(row[2 + j])
                continue
            found = []
            for other in rows:
                shared = [i for i in range(2, 5) if row[i] is not None and other[i] is not None]
                if other[1] == row[1] and other[2 + j] is not None and shared:
                    squares = sum((row[i] - other[i]) ** 2 for i in shared)
                    found.append((math.sqrt(3 / len(shared) * squares), other[0], other[2 + j]))
            best = sorted(found)[:k]
            filled.append(sum(b[2] for b in best) / len(best) if best else means[j])
        out.append((row[0], *filled))
    return out


def made_up(n, blocks, seed=3):
    rng = random.Random(seed)
    return [(i, rng.choice(blocks),
             None if rng.random() < 0.2 else float(rng.randint(1, 3)),
             None if rng.random() < 0.3 else rng.choice([0.0, 0.0, float(rng.randint(1, 60)) * 250, round(rng.lognormvariate(8, 1), 2)]),
             None if rng.random() < 0.2 else float(rng.choice([0, 18, 25, 40, 41, 42, 63, 999])))
            for i in rng.sample(range(10_000), n)]


def assert_same(got, expected):
    got = {r[0]: tuple(r)[1:] for r in got}
    assert len(got) == len(expected)
    for key, *values in expected:
        assert got[key] == pytest.approx(values, rel=1e-9), key


@pytest.mark.parametrize("piece", [40, 100_000], ids=["many pieces", "one piece"])
@pytest.mark.parametrize("blocks", [["all"], ["a", "b", None]], ids=["whole", "blocked"])
def test_equals_all_pairs(spark, monkeypatch, piece, blocks):
    monkeypatch.setattr(neighbours, "PIECE_POINTS", piece)
    rows = made_up(500, blocks)
    df = spark.createDataFrame(rows, "customer_id long, of string, kyc_level double, monthly_income double, age double")
    got = neighbours.impute_nearest(df, "customer_id", list(COLUMNS), "monthly_income", (F.col("of"),)).collect()
    assert_same(got, all_pairs(rows))


def test_unusual_tables(spark):
    schema = "customer_id long, kyc_level double, monthly_income double, age double"

    def filled(rows):
        df = spark.createDataFrame(rows, schema)
        return sorted(tuple(r) for r in neighbours.impute_nearest(df, "customer_id", list(COLUMNS), "monthly_income").collect())

    assert filled([]) == []
    assert filled([(1, None, None, None)]) == [(1, None, None, None)]
    assert filled([(1, 2.0, float("nan"), None), (2, None, 10.0, None)]) == [(1, 2.0, 10.0, None), (2, 2.0, 10.0, None)]
    assert filled([(1, 1.0, 1.0, 1.0)]) == [(1, 1.0, 1.0, 1.0)]


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_profile_jobs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = spark.read.parquet(f"{data_dir}/customer_profiles.parquet")
    number = [F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in COLUMNS]
    near = F.concat_ws("|", *(F.coalesce(F.trim(F.lower(c)), F.lit("(none)")) for c in ("segment", "region")))
    rows = [tuple(r) for r in table.select("customer_id", near, *number).collect()]
    assert_same(profiles.impute_knn_blocked(spark, data_dir).collect(), all_pairs(rows))
    assert_same(profiles.impute_knn(spark, data_dir).collect(), all_pairs([(r[0], "all", *r[2:]) for r in rows]))
