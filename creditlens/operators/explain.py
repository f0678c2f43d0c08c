"""How much each feature raised or lowered a score, as the average over all orders of filling the features in (Shapley values)."""

from __future__ import annotations

from collections.abc import Callable
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.forests import forest_nodes, laid_out
from creditlens.operators.logistic import PenalizedLogisticRegressionModel
from creditlens.operators.training import score


def contributions(model: PipelineModel, rows: DataFrame, key: str, features: list[str]) -> DataFrame:
    """One row for each row of ``rows`` and feature: its value, its contribution, and the scores without and with all features.

    The model starts with fitted fill values, so a feature not yet filled in is a NULL.  Features that are missing or equal the
    fill value contribute 0.  Each row is explained by itself, from the weights or the trees of the model, so rows are not multiplied.
    """
    names = model.stages[0].getInputCols()
    blank = rows.sparkSession.createDataFrame([(None,) * len(names)], ", ".join(f"`{c}` double" for c in names))
    base = score(model, blank, []).first()["risk_score"]
    fill = np.array(model.stages[0].transform(blank).first(), float)
    last = model.stages[-1]
    if isinstance(last, PenalizedLogisticRegressionModel):
        parts = linear_contributions(np.array(last.getOrDefault("weights")), fill)
    else:
        parts = forest_contributions(forest_nodes(rows.sparkSession, last), fill)

    @F.arrow_udf("array<double>")
    def explained(x: pa.Array) -> pa.Array:
        found = parts(x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1))
        return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(names), found.ravel())

    scaled = model.stages[0].transform(rows.select(key, F.struct(*features).alias("_own"), *names))
    scored = score(PipelineModel(model.stages[1:]), scaled, [key, "_own", F.array(*names).alias("_x")]).withColumn("_parts", explained("_x"))
    each = F.explode(F.array(*(F.struct(
        F.lit(f).alias("feature"), F.col(f"_own.{f}").cast("double").alias("feature_value"), F.col("_parts")[names.index(f)].alias("contribution")) for f in features)))
    return scored.select(key, each.alias("_one"), F.lit(base).alias("base_score"), "risk_score").select(key, "_one.*", "base_score", "risk_score")


def linear_contributions(weights: np.ndarray, fill: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function from a feature matrix to the contributions under a logistic model (bias last), by scoring every set of features."""
    p = len(fill)
    sets = np.arange(1 << p)
    size = np.bitwise_count(sets).tolist()
    # the share of all orders in which exactly this set precedes a given feature
    share = np.array([factorial(s) * factorial(max(p - s - 1, 0)) / factorial(p) for s in size])
    without = [np.flatnonzero(sets >> i & 1 == 0) for i in range(p)]

    def found(X: np.ndarray) -> np.ndarray:
        steps = (X - fill) * weights[:-1]
        z = np.full((len(X), 1), fill @ weights[:-1] + weights[-1])
        for i in range(p):
            z = np.hstack([z, z + steps[:, i:i + 1]])
        risk = 0.5 * (1.0 + np.tanh(0.5 * z))
        return np.column_stack([((risk[:, s | 1 << i] - risk[:, s]) * share[s]).sum(axis=1) for i, s in enumerate(without)])

    return found


def forest_contributions(nodes: pd.DataFrame, fill: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function from a feature matrix to the contributions under a forest.

    A row and the fill values walk down a tree together and part only at nodes where their values go different ways.  From there
    one copy stands for the sets with that feature, one for those without.  So each leaf that any set of features reaches
    is found once, with the features that must be, and those that must not be, in the set.
    """
    roots, left, right, feature, threshold, share = laid_out(nodes)
    p, inner, bit = len(fill), left != np.arange(len(left)), 1 << feature
    fill_left = fill[feature] <= threshold
    # over all orders: how often a feature completes, or spoils, the conditions of a leaf that needs n features in the set and m out of it
    completes, spoils = (np.array([[factorial(max(n - d, 0)) * factorial(max(m - 1 + d, 0)) / factorial(n + m) for m in range(p + 1)] for n in range(p + 1)]) for d in (1, 0))

    def found(X: np.ndarray) -> np.ndarray:
        n = len(X)
        flat, total = np.ascontiguousarray(X.T).ravel(), np.zeros((p, n))
        for root in roots:
            row, at, with_, without = np.arange(n), np.full(n, root), np.zeros(n, int), np.zeros(n, int)
            leaves = []
            while len(row):
                going = inner.take(at)
                ends = np.flatnonzero(~going & (with_ | without > 0))
                leaves.append([c.take(ends) for c in (row, at, with_, without)])
                going = np.flatnonzero(going)
                row, at, with_, without = (c.take(going) for c in (row, at, with_, without))
                own, other, this = flat.take(feature.take(at) * n + row) <= threshold.take(at), fill_left.take(at), bit.take(at)
                part = own != other
                a, b = np.flatnonzero(~part | (without & this == 0)), np.flatnonzero(part & (with_ & this == 0))
                to = np.concatenate([own.take(a), other.take(b)])
                both = np.concatenate([a, b])
                row, at = row.take(both), np.where(to, left.take(at.take(both)), right.take(at.take(both)))
                with_, without = (np.concatenate([with_.take(a) | this.take(a) * part.take(a), with_.take(b)]),
                                  np.concatenate([without.take(a), without.take(b) | this.take(b)]))
            row, at, with_, without = (np.concatenate(c) for c in zip(*leaves))
            need = np.bitwise_count(with_), np.bitwise_count(without)
            up, down = share.take(at) * completes[need], share.take(at) * spoils[need]
            for i in range(p):
                total[i] += np.bincount(row, up * (with_ >> i & 1) - down * (without >> i & 1), n)
        return total.T / len(roots)

    return found
