"""Seeded stratified splits and folds, the two model families, and cross-validated grid search.

Splits are exact and layout-independent: each row gets a seeded hash of its
key; rows are ranked within (class, hash bucket) by that hash, and bucket
offsets from a small count table turn local ranks into class ranks.  No
window ever spans a whole class, so a class holding most rows still spreads
over many tasks.

Model families (MLlib underneath, preprocessing fitted inside every fit):
  * logistic regression minimising C x summed log-loss + penalty, the
    intercept penalised like the weight of a constant feature 1
    (:mod:`creditlens.operators.logistic`);
  * random forest with Gini splits over a random square root of the features.
Both start with :class:`MedianStandardScaler`, so a saved model carries its
fill values and scaling and binds features by name.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditlens.operators.forests import SpreadForestClassifier, forest_scorer
from creditlens.operators.logistic import PenalizedLogisticRegression, fit_together
from creditlens.operators.metrics import roc_auc
from creditlens.operators.scale import MedianStandardScaler
from creditlens.workspace import spread

SEED = 42
HASH_BUCKETS = 1024
VECTOR = "_features_vec"
MAX_TREE_DEPTH = 30  # the deepest tree MLlib grows; stands for "unlimited"


# ---------------------------------------------------------------- splits and folds

def _seeded_order(key: str, seed: int) -> tuple:
    h = F.xxhash64(F.lit(seed), F.col(key))
    return h, F.pmod(h, F.lit(HASH_BUCKETS))


def test_quotas(class_counts: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Test rows per class: ceil(fraction x n) shared by floor, then largest remainder.

    Remainder ties go to the smaller class label.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {}
    # exact rational arithmetic: ceil(0.2 x 1000) must be 200, not 201
    t = math.ceil(Fraction(str(test_fraction)) * n)
    quotas = {c: (k * t) // n for c, k in class_counts.items()}
    rest = t - sum(quotas.values())
    by_rem = sorted(class_counts, key=lambda c: (-((class_counts[c] * t) % n), c))
    for c in by_rem[:rest]:
        quotas[c] += 1
    return quotas


def class_ranks(df: DataFrame, label: str, key: str, seed: int = SEED) -> tuple[DataFrame, dict[int, int]]:
    """1-based seeded rank of every row within its class, and the class sizes.

    Ranks depend only on the key, the seed and the class, never on partitioning.
    """
    h, bucket = _seeded_order(key, seed)
    hashed = df.withColumn("_h", h).withColumn("_b", bucket)
    counts = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    # at most classes x HASH_BUCKETS rows: offsets are a small window
    w = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_nb").over(w), F.lit(0))).select(label, "_b", "_off")
    local = Window.partitionBy(label, "_b").orderBy("_h", key)
    ranked = (
        hashed.withColumn("_r", F.row_number().over(local))
        .join(F.broadcast(offsets), [label, "_b"])
        .withColumn("_rank", F.col("_off") + F.col("_r"))
        .drop("_h", "_b", "_r", "_off")
    )
    sizes = {r[label]: r["n"] for r in counts.groupBy(label).agg(F.sum("_nb").alias("n")).collect()}
    return ranked, sizes


def stratified_split(df: DataFrame, label: str, key: str, test_fraction: float = 0.2,
                     seed: int = SEED, folds: int = 3) -> DataFrame:
    """Adds ``split`` ('train' / 'test') and ``fold`` (0..folds-1 for train rows, NULL for test).

    Test rows of a class are its lowest seeded ranks up to the class quota.
    Training rows are laid end to end class after class in rank order and
    dealt round-robin into folds, so per class and in total fold sizes differ
    by at most one.
    """
    ranked, sizes = class_ranks(df, label, key, seed)
    quotas = test_quotas(sizes, test_fraction)
    start, offset = {}, 0
    for c in sorted(sizes):
        start[c] = offset
        offset += sizes[c] - quotas[c]
    quota_of = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    start_of = F.create_map(*[x for c, s in start.items() for x in (F.lit(c), F.lit(s))])
    q = F.element_at(quota_of, F.col(label))
    is_test = F.col("_rank") <= q
    pos = F.element_at(start_of, F.col(label)) + F.col("_rank") - q - 1
    return ranked.select(
        *df.columns,
        F.when(is_test, F.lit("test")).otherwise(F.lit("train")).alias("split"),
        F.when(~is_test, F.pmod(pos, F.lit(folds))).cast("int").alias("fold"),
    )


# ---------------------------------------------------------------- model families

def logreg_pipeline(features: list[str], label: str, C: float = 1.0, penalty: str = "l2") -> Pipeline:
    return Pipeline(stages=[
        MedianStandardScaler(inputCols=list(features)),
        PenalizedLogisticRegression(inputCols=list(features), labelCol=label, C=C, penalty=penalty),
    ])


def forest_pipeline(features: list[str], label: str, trees: int = 100, depth: int | None = None,
                    seed: int = SEED) -> Pipeline:
    return Pipeline(stages=[
        MedianStandardScaler(inputCols=list(features)),
        VectorAssembler(inputCols=list(features), outputCol=VECTOR),
        SpreadForestClassifier(
            featuresCol=VECTOR, labelCol=label, numTrees=trees,
            maxDepth=MAX_TREE_DEPTH if depth is None else depth, impurity="gini",
            featureSubsetStrategy="sqrt", bootstrap=True, seed=seed, maxBins=64,
            # rows remember their node, or every level would walk down all trees from the root
            cacheNodeIds=True,
        ),
    ])


@dataclass(frozen=True)
class Candidate:
    family: str
    params: dict

    @property
    def params_json(self) -> str:
        return json.dumps(self.params)

    def pipeline(self, features: list[str], label: str) -> Pipeline:
        if self.family == "logreg":
            return logreg_pipeline(features, label, **self.params)
        trees, depth = self.params["trees"], self.params["depth"]
        return forest_pipeline(features, label, trees=trees, depth=depth)


def default_candidates() -> list[Candidate]:
    """The search grid, in the order ties are broken."""
    lr = [Candidate("logreg", {"C": c, "penalty": p}) for c in (0.01, 0.1, 1, 10) for p in ("l1", "l2")]
    rf = [Candidate("rf", {"trees": t, "depth": d}) for t in (50, 100) for d in (3, 5, 10)]
    return lr + rf


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus risk_score (class-1 probability) and predicted (risk_score > 0.5)."""
    out = model.transform(df)
    p1 = vector_to_array(F.col("probability"))[1]
    return out.select(*keep, p1.alias("risk_score"), (p1 > 0.5).cast("int").alias("predicted"))


def _held_out_scores(held: DataFrame, features: list[str], label: str, part: str,
                     linear: dict[int, dict[int, np.ndarray]], forests: dict[int, tuple[list[int], Callable]]) -> DataFrame:
    """Class-1 probability of every held-out row under every candidate fitted without its fold.

    ``linear`` gives for each part the weights of its candidates, ``forests`` the candidates a grown forest
    stands for and the function that scores them.
    """
    n = len(features)

    def scores(batches):
        for pdf in batches:
            for p, rows in pdf.groupby(part):
                X = rows.iloc[:, :n].to_numpy(dtype=float)
                found = {i: 0.5 * (1.0 + np.tanh(0.5 * (X @ w[:-1] + w[-1]))) for i, w in linear.get(p, {}).items()}
                if p in forests:
                    members, share = forests[p]
                    found.update(zip(members, share(X)))
                for i, risk in found.items():
                    yield pd.DataFrame({"_cand": i, "_fold": p, "label": rows[label].to_numpy(), "risk_score": risk})

    return held.select(*features, label, part).mapInPandas(scores, "_cand int, _fold int, label int, risk_score double")


def grid_search(train: DataFrame, features: list[str], label: str,
                candidates: list[Candidate] | None = None, fold_col: str = "fold") -> DataFrame:
    """Mean cross-validated exact AUC per candidate, with in-family rank and best flag.

    Fill values and scaling are fitted once per fold.  All logistic candidates of all folds are solved together, one pass
    over the rows per iteration.  One forest per fold, with the most trees and the greatest depth, stands for
    all forest candidates: trees are grown level by level, so their upper levels are the shallower trees.  A fold
    whose held-out rows lack a class has no AUC and is left out of the mean.
    """
    candidates = candidates or default_candidates()
    folds = sorted(r[0] for r in train.select(fold_col).distinct().collect())
    with ThreadPoolExecutor(max_workers=max(1, len(folds))) as pool:
        scalers = list(pool.map(lambda f: MedianStandardScaler(inputCols=list(features)).fit(train.where(F.col(fold_col) != f)), folds))
        # every row once per fold, scaled as that fold's training rows
        rows = spread(reduce(DataFrame.unionByName, (
            scaler.transform(train).select(*features, F.col(label).cast("int").alias(label), F.lit(f).alias("_part"),
                                           (F.col(fold_col) == f).alias("_held")) for f, scaler in zip(folds, scalers)))).persist()
        linear = [i for i, c in enumerate(candidates) if c.family == "logreg"]
        trees = [i for i, c in enumerate(candidates) if c.family == "rf"]
        sizes = [(candidates[i].params["trees"], candidates[i].params["depth"] or MAX_TREE_DEPTH) for i in trees]

        def grown(f):
            most, deepest = max(t for t, _ in sizes), max(d for _, d in sizes)
            stages = forest_pipeline(features, label, trees=most, depth=deepest).getStages()[1:]
            model = Pipeline(stages=stages).fit(rows.where((F.col("_part") == f) & ~F.col("_held")))
            return trees, forest_scorer(train.sparkSession, model.stages[-1], sizes)

        growing = {f: pool.submit(grown, f) for f in folds} if trees else {}
        fits = [(f, i) for f in folds for i in linear]
        solved = fit_together(rows.where(~F.col("_held")), features, label, "_part",
                              [(f, candidates[i].params["C"], candidates[i].params["penalty"]) for f, i in fits]) if fits else []
        weights = {f: {i: w for (g, i), w in zip(fits, solved) if g == f} for f in folds}
        forests = {f: task.result() for f, task in growing.items()}
    preds = _held_out_scores(rows.where("_held"), features, label, "_part", weights, forests)
    aucs = roc_auc(preds, ["_cand", "_fold"]).groupBy("_cand").agg(F.avg("roc_auc").alias("mean_cv_auc"))
    mean = {r["_cand"]: r["mean_cv_auc"] for r in aucs.collect()}
    rows.unpersist()
    ranking = []
    for fam in dict.fromkeys(c.family for c in candidates):
        members = [(i, c) for i, c in enumerate(candidates) if c.family == fam]
        order = sorted(members, key=lambda ic: (-(mean.get(ic[0]) if mean.get(ic[0]) is not None else -1.0), ic[0]))
        for rank, (i, c) in enumerate(order, start=1):
            ranking.append((c.family, c.params_json, mean.get(i), rank, rank == 1))
    return train.sparkSession.createDataFrame(
        ranking, "family string, params string, mean_cv_auc double, rank int, is_best boolean"
    )
