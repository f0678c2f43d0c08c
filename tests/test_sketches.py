"""Sketched profiles stay within their error bounds."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditlens.operators import profiling


def test_top_values_of_a_mostly_distinct_column(spark):
    # about 200,000 distinct values, and 30 that repeat
    frequent = F.when(F.col("id") % 4 == 0, F.concat(F.lit("often "), F.floor(F.sqrt(F.col("id") % 900)).cast("string")))
    table = spark.range(0, 280_000, 1, 12).select(F.coalesce(frequent, F.col("id").cast("string")).alias("a"), F.when(F.col("id") % 3 == 0, "x").alias("b"))
    exact = Counter({(r[0]): r[1] for r in table.groupBy("a").count().where("count > 1").collect()})
    got = profiling.approx_top_values(table, ["a", "b"]).collect()
    found = {r["value"]: r["count"] for r in got if r["column_name"] == "a"}
    assert sorted(r["rank"] for r in got if r["column_name"] == "a") == list(range(1, 21))
    assert all(abs(count - exact.get(value, 1)) <= 280 for value, count in found.items())
    twentieth = exact.most_common(20)[-1][1]
    assert {v for v, n in exact.items() if n > twentieth + 560} <= set(found)
    assert [tuple(r) for r in got if r["column_name"] == "b"] == [("b", 1, "x", 93_334)]
