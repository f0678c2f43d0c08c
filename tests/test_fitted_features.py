"""Ranks, category dictionaries, the saved feature pipeline and the drift index, against plain Python."""

from __future__ import annotations

import math

import numpy as np
import pytest
from creditlens.operators.drift import population_stability
from creditlens.operators.ranks import exact_quantiles, running_totals


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    many, few = rng.normal(size=3000), rng.integers(0, 4, 3000)
    rows = [(float(a), int(b), None) for a, b in zip(many, few)] + [(float("nan"), None, None)]
    fractions = [0.0, 0.25, 1 / 3, 0.5, 1.0]
    got = exact_quantiles(spark.createDataFrame(rows, "many double, few int, none double"), ["many", "few", "none"], fractions)
    assert got["many"] == pytest.approx(np.quantile(many, fractions))
    assert got["few"] == pytest.approx(np.quantile(few, fractions))
    assert got["none"] == [None] * 5


def test_running_totals_per_group(spark):
    rows = [(k, v, v + 1) for k in ("a", None) for v in range(50)]
    got = running_totals(spark.createDataFrame(rows, "k string, v int, n int"), ["k"], ["v"], "n", "below").collect()
    assert {(r["k"], r["v"]): r["below"] for r in got} == {(k, v): sum(range(1, v + 1)) for k, v, _ in rows}


def test_stability_index_by_hand(spark):
    training = spark.createDataFrame([(float(i),) for i in range(1, 11)], "x double")
    current = spark.createDataFrame([(float(i),) for i in range(1, 6)] * 2 + [(None,)], "x double")
    t, c = [1] * 10 + [0], [2] * 5 + [0] * 5 + [1]
    want = 0.0
    for a, b in zip(t, c):
        a, b = (a + 0.5, b + 0.5) if 0 in (a, b) else (a, b)
        want += (b / 11 - a / 10) * math.log((b / 11) / (a / 10))
    row = population_stability(training, current, ["x"]).first()
    assert (row["n_training"], row["n_current"], row["drifted"]) == (10, 11, True) and row["psi"] == pytest.approx(want)
    with pytest.raises(ValueError):
        population_stability(training.limit(0), current, ["x"])
