"""Penalised logistic regression solved by distributed (proximal) Newton steps.

Objective, with the intercept treated as the weight of a constant feature 1
and penalised like every other weight:

    C * sum_i logloss(y_i, w . x_i)  +  0.5 * ||w||^2     (l2)
    C * sum_i logloss(y_i, w . x_i)  +  ||w||_1           (l1)

MLlib's LogisticRegression cannot express this: it never penalises its
intercept and it ignores constant columns, so a column of ones gets weight 0.

Several fits, such as all candidates and folds of a search, are solved
together.  Each iteration is one pass over the training rows giving every
unfinished fit the loss, the gradient and the (p + 1) x (p + 1) Hessian of its
log-loss part: every partition sums its blocks of rows with numpy
(``mapInPandas``) and the partial sums are added in a small grouped aggregate.
A single JVM aggregate would do the same work, but its 50-odd sums over an
inlined margin expression cost about a second of planning per iteration.  The
small Newton system (or, for l1, the penalised quadratic model, solved by a
search over the signs of the weights) runs on the driver.  A step that does not lower
the objective enough is halved and tried again in the next pass.
Only O(p^2) numbers per fit and iteration cross to the driver, whatever the row count.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.workspace import spread

SHORTEST_STEP = 0.5 ** 20
#: Rows of one matrix, and of the slices of it that are worked on while they are in the processor's cache.
BLOCK_ROWS, CACHED_ROWS = 1 << 16, 1 << 11


def _margin(xs: list[Column], w: np.ndarray) -> Column:
    z = F.lit(float(w[-1]))
    for x, wj in zip(xs, w[:-1]):
        z = z + x * F.lit(float(wj))
    return z


def _penalty(w: np.ndarray, penalty: str) -> float:
    return float(np.abs(w).sum()) if penalty == "l1" else 0.5 * float(w @ w)


def _blocks(data: DataFrame, features: list[str], label: str, part: str) -> DataFrame:
    """The rows as matrices of up to ``BLOCK_ROWS`` rows of one part: the features, a column of ones and the label.

    Rows missing a feature or the label take no part.  Matrices travel to Python as they are, so no pass has to convert rows again.
    """
    n = len(features)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[np.ndarray]] = {}

        def block(p: int) -> pd.DataFrame:
            return pd.DataFrame({"part": [p], "rows": [np.vstack(held.pop(p)).tobytes()]})

        for pdf in batches:
            cols = [pdf.iloc[:, j].to_numpy(dtype=float, na_value=np.nan) for j in range(n + 1)]
            rows = np.column_stack([*cols[:n], np.ones(len(pdf)), cols[n]])
            whole, parts = ~np.isnan(rows).any(axis=1), pdf.iloc[:, n + 1].to_numpy()
            for p in np.unique(parts[whole]).tolist():
                held.setdefault(p, []).append(rows[whole & (parts == p)])
                if sum(map(len, held[p])) >= BLOCK_ROWS:
                    yield block(p)
        for p in list(held):
            yield block(p)

    return data.select(*features, label, part).mapInPandas(pack, "part int, rows binary")


def _derivatives(blocks: DataFrame, size: int, trials: list[tuple[int, np.ndarray]]) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Summed log-loss, its gradient and Hessian for each (part, ``size`` weights), all in one pass.

    Weights have the bias last and see only the rows of their part.  Each partition adds up its blocks into one
    vector; the vectors of all partitions are then added position by position in a small grouped sum, so nothing
    row-sized and nothing per-partition reaches the driver.  The task code only uses numpy, pandas and its own
    closure, so executors need nothing of this package installed.
    """
    places = {p: [i for i, (q, _) in enumerate(trials) if q == p] for p in {p for p, _ in trials}}
    weights = {p: np.column_stack([trials[i][1] for i in members]) for p, members in places.items()}
    # the Hessian is symmetric: one half is summed
    one, other = np.triu_indices(size)

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((len(trials), 1 + size + len(one)))
        for pdf in batches:
            for p, block in zip(pdf["part"], pdf["rows"]):
                if p not in places:
                    continue
                rows = np.frombuffer(block).reshape(-1, size + 1)
                for start in range(0, len(rows), CACHED_ROWS):
                    X, y = rows[start:start + CACHED_ROWS, :-1], rows[start:start + CACHED_ROWS, -1:]
                    z = X @ weights[p]
                    small = np.exp(-np.abs(z))
                    share = np.where(z >= 0, 1.0, small) / (1.0 + small)
                    # log(1 + exp(z)) - y z, computed without overflow
                    loss = np.sum(np.maximum(z, 0.0) + np.log1p(small) - y * z, axis=0)
                    columns = np.ascontiguousarray(X.T)
                    curved = (columns[one] * columns[other]) @ (share * (1.0 - share))
                    acc[places[p]] += np.vstack([loss, columns @ (share - y), curved]).T
        yield pd.DataFrame({"v": [acc.ravel().tolist()]})

    partial = blocks.mapInPandas(per_partition, "v array<double>")
    total = np.zeros(len(trials) * (1 + size + len(one)))
    for r in partial.select(F.posexplode("v")).groupBy("pos").agg(F.sum("col").alias("s")).collect():
        total[r["pos"]] = r["s"]
    found = []
    for v in total.reshape(len(trials), -1):
        hessian = np.zeros((size, size))
        hessian[one, other] = hessian[other, one] = v[size + 1:]
        found.append((float(v[0]), v[1:size + 1], hessian))
    return found


def _l1_direction(g: np.ndarray, h: np.ndarray, w: np.ndarray) -> np.ndarray:
    """argmin_d g.d + 0.5 d'Hd + ||w + d||_1, solved exactly by a search over the signs of the weights.

    With given signs the minimum is that of a linear system.  The way there ends at the best point at which a weight
    becomes 0, if one is better; zero weights join in while that lowers the value.  Correlated features, on which
    a descent along one weight at a time hardly moves, take no more steps than others.
    """
    h = h + np.eye(len(w)) * 1e-12 * max(1.0, h.diagonal().max())
    q, v = g - h @ w, w.copy()

    def value(v: np.ndarray) -> float:
        return float(q @ v + 0.5 * v @ h @ v + np.abs(v).sum())

    signs = np.sign(v)
    for _ in range(100 * len(w)):
        slope = q + h @ v
        settled = np.abs(slope + signs)[signs != 0].max(initial=0.0) <= 1e-9 * max(1.0, np.abs(q).max())
        if settled:
            pull = np.where(signs == 0, np.abs(slope) - 1.0, 0.0)
            joins = int(pull.argmax())
            if pull[joins] <= 1e-9 * max(1.0, np.abs(q).max()):
                break
            signs[joins] = -np.sign(slope[joins])
        used = np.flatnonzero(signs)
        to = np.zeros_like(v)
        to[used] = np.linalg.solve(h[np.ix_(used, used)], -(q + signs)[used])
        points = [to]
        for j in used[(v[used] != 0) & (np.sign(to[used]) != np.sign(v[used]))]:
            point = v + (to - v) * v[j] / (v[j] - to[j])
            point[j] = 0.0
            points.append(point)
        best = min(points, key=value)
        if value(best) >= value(v):
            break
        v, signs = best, np.sign(best)
    return v - w


def _direction(g, h, w, C, penalty):
    if penalty == "l2":
        grad = C * g + w
        step = -np.linalg.solve(C * h + np.eye(len(w)), grad)
        return step, float(grad @ step)
    step = _l1_direction(C * g, C * h, w)
    return step, float(C * g @ step) + _penalty(w + step, "l1") - _penalty(w, "l1")


class _Descent:
    """One fit under way: its best weights so far and the weights to try next."""

    def __init__(self, size: int, C: float, penalty: str, tol: float):
        if penalty not in ("l1", "l2"):
            raise ValueError(f"penalty must be l1 or l2, not {penalty!r}")
        self.C, self.penalty, self.tol = C, penalty, tol
        self.best = self.trial = self.step = np.zeros(size)
        self.objective, self.slope, self.length = np.inf, 0.0, 1.0
        self.done = False

    def take(self, loss: float, g: np.ndarray, h: np.ndarray) -> None:
        """Moves on from the derivatives at ``trial``: a new Newton step, or half the last one."""
        objective = self.C * loss + _penalty(self.trial, self.penalty)
        if objective <= self.objective + 1e-4 * self.length * min(self.slope, 0.0):
            gain, self.objective, self.best = self.objective - objective, objective, self.trial
            self.step, self.slope = _direction(g, h, self.best, self.C, self.penalty)
            self.length = 1.0
            self.done = gain <= self.tol * max(1.0, abs(objective)) or np.max(np.abs(self.step)) < self.tol
        else:
            self.length /= 2
            self.done = self.length < SHORTEST_STEP
        self.trial = self.best + self.length * self.step


def fit_together(data: DataFrame, features: list[str], label: str, part: str, fits: list[tuple[int, float, str]],
                 max_iter: int = 100, tol: float = 1e-10) -> list[np.ndarray]:
    """Weights of several fits, each given as (part, C, penalty), with one pass over the rows per iteration.

    A fit sees the rows whose column ``part`` has its value.  Weights are
    those of ``features`` in order, bias last.
    """
    size = len(features) + 1
    descents = [_Descent(size, C, penalty, tol) for _, C, penalty in fits]
    blocks = _blocks(data, features, label, part).persist()
    for _ in range(max_iter):
        going = [i for i, d in enumerate(descents) if not d.done]
        if not going:
            break
        for i, derivatives in zip(going, _derivatives(blocks, size, [(fits[i][0], descents[i].trial) for i in going])):
            descents[i].take(*derivatives)
    blocks.unpersist()
    for (_, C, penalty), d in zip(fits, descents):
        if not d.done:
            warnings.warn(f"weights still moved after {max_iter} passes (C = {C}, {penalty})", stacklevel=2)
    return [d.best for d in descents]


def fit_penalized_logistic(data: DataFrame, features: list[str], label: str, C: float = 1.0,
                           penalty: str = "l2", max_iter: int = 100, tol: float = 1e-10) -> np.ndarray:
    """Weights (features in order, bias last) minimising the penalised objective over all rows."""
    return fit_together(data.withColumn("_part", F.lit(0)), features, label, "_part", [(0, C, penalty)], max_iter, tol)[0]


class PenalizedLogisticRegression(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator for the penalised objective above; features are named double columns."""

    inputCols = Param(Params._dummy(), "inputCols", "feature columns", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "0/1 label column", TypeConverters.toString)
    C = Param(Params._dummy(), "C", "inverse regularisation strength", TypeConverters.toFloat)
    penalty = Param(Params._dummy(), "penalty", "l1 or l2", TypeConverters.toString)
    maxIter = Param(Params._dummy(), "maxIter", "Newton iterations", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, labelCol: str = "label", C: float = 1.0,
                 penalty: str = "l2", maxIter: int = 100):
        super().__init__()
        self._setDefault(labelCol="label", C=1.0, penalty="l2", maxIter=100)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PenalizedLogisticRegressionModel":
        cols = self.getOrDefault(self.inputCols)
        label = self.getOrDefault(self.labelCol)
        data = spread(dataset.select(*[F.col(c).cast("double").alias(c) for c in cols],
                                     F.col(label).cast("double").alias(label))).persist()
        try:
            w = fit_penalized_logistic(data, cols, label, self.getOrDefault(self.C),
                                       self.getOrDefault(self.penalty), self.getOrDefault(self.maxIter))
        finally:
            data.unpersist()
        return PenalizedLogisticRegressionModel(inputCols=cols, weights=[float(v) for v in w])


class PenalizedLogisticRegressionModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability`` ([p0, p1] vector) and ``prediction`` (p1 > 0.5) by column name."""

    inputCols = Param(Params._dummy(), "inputCols", "feature columns", TypeConverters.toListString)
    weights = Param(Params._dummy(), "weights", "weights, bias last", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, weights: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        w = np.array(self.getOrDefault(self.weights))
        z = _margin([F.col(c).cast("double") for c in cols], w)
        p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
        return dataset.withColumn("_p1", p1).withColumn(
            "probability", array_to_vector(F.array(F.lit(1.0) - F.col("_p1"), F.col("_p1")))
        ).withColumn("prediction", (F.col("_p1") > 0.5).cast("double")).drop("_p1")
