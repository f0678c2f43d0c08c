"""Random forests grown on all cores, and scores of smaller and shallower forests read from one grown forest.

A forest of limited depth is grown level by level from counts.  Rows are kept as one byte for each feature, the number
of the bin its value falls in.  In each pass every task walks its rows down the trees and counts them by node, bin and
class; the counts of all tasks are added up for each tree, which gives the best split of each node.  The size of the counts
depends on trees and depth, not on the rows.  Deeper forests have as many nodes as rows and are left to MLlib.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from math import ceil, exp, factorial, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, keyword_only
from pyspark.ml import Model, classification
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.workspace import shared_dir, spread, stored

#: The deepest forest that is grown from counts.
COUNTED_DEPTH = 12
#: Rows that are walked down a tree in one go.
BLOCK_ROWS = 1 << 16
#: Quantiles looked at for split points; a column with fewer distinct values than bins is split between all of them.
QUANTILES = 1000


class RandomForestClassifier(classification.RandomForestClassifier):
    """A random forest for classes 0 and 1 with MLlib's parameters: bootstrap samples, Gini splits, a random square root of the features."""

    def _fit(self, dataset: DataFrame) -> Model:
        if self.getMaxDepth() > COUNTED_DEPTH:
            return super()._fit(dataset)
        rows = dataset.select(vector_to_array(self.getFeaturesCol()).alias("x"), F.col(self.getLabelCol()).cast("int").alias("y"))
        nodes = _grown(rows, self.getNumTrees(), self.getMaxDepth(), self.getMaxBins(), self.getSeed())
        return CountedForestModel(featuresCol=self.getFeaturesCol(), **{c: nodes[c].tolist() for c in nodes})


class SpreadForestClassifier(RandomForestClassifier):
    """The random forest, grown on all cores however few partitions the training rows have."""

    def _fit(self, dataset: DataFrame) -> Model:
        return super()._fit(spread(dataset.select(self.getFeaturesCol(), self.getLabelCol())))


class CountedForestModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability`` ([p0, p1] vector) and ``prediction`` (p1 > 0.5); the parameters list the nodes of all trees."""

    featuresCol = Param(Params._dummy(), "featuresCol", "vector of features", TypeConverters.toString)
    tree = Param(Params._dummy(), "tree", "tree of each node", TypeConverters.toListInt)
    left = Param(Params._dummy(), "left", "left child, the right one follows it; -1 for a leaf", TypeConverters.toListInt)
    feature = Param(Params._dummy(), "feature", "feature that splits the node", TypeConverters.toListInt)
    threshold = Param(Params._dummy(), "threshold", "largest value that goes left", TypeConverters.toListFloat)
    share = Param(Params._dummy(), "share", "class-1 share of the training rows in the node", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, featuresCol: str | None = None, tree: list[int] | None = None, left: list[int] | None = None,
                 feature: list[int] | None = None, threshold: list[float] | None = None, share: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def nodes(self) -> pd.DataFrame:
        """One row per node, trees one after another; ``left`` and ``right`` count from 0 within a tree."""
        nodes = pd.DataFrame({c: self.getOrDefault(c) for c in ("tree", "left", "feature", "threshold", "share")})
        return nodes.assign(right=nodes["left"] + 1)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        nodes = self.nodes()
        scores = _scorer(nodes, [(int(nodes["tree"].max()) + 1, COUNTED_DEPTH)])

        @F.arrow_udf("double")
        def risk(x: pa.Array) -> pa.Array:
            return pa.array(scores(x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1))[0])

        p1 = risk(vector_to_array(self.getOrDefault(self.featuresCol)))
        return dataset.withColumn("_p1", p1).withColumn("probability", array_to_vector(F.array(F.lit(1.0) - F.col("_p1"), F.col("_p1")))).withColumn(
            "prediction", (F.col("_p1") > 0.5).cast("double")).drop("_p1")


def _split_points(rows: DataFrame, p: int, bins: int) -> list[np.ndarray]:
    """Rising values of each feature at which it may be split, at most ``bins`` - 1.

    They are quantiles of all rows: each task sums up its batches in a fixed number of values, and these are merged.
    """
    steps = np.linspace(0, 1, QUANTILES + 1)

    def merged(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        order = values.argsort(axis=1)
        reach = weights[order].cumsum(axis=1)
        places = [np.searchsorted(r, steps * r[-1]).clip(max=len(r) - 1) for r in reach]
        return np.array([v[o[at]] for v, o, at in zip(values, order, places)])

    def together(summaries: list[np.ndarray], sizes: list[int]) -> np.ndarray:
        return merged(np.hstack(summaries), np.repeat(np.array(sizes, float), QUANTILES + 1))

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries, sizes = [], []
        for batch in batches:
            if batch.num_rows:
                X = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                summaries.append(merged(X.T, np.ones(len(X))))
                sizes.append(len(X))
        if sizes:
            yield pa.RecordBatch.from_pydict({"n": [sum(sizes)], "summary": [together(summaries, sizes).tobytes()]})

    parts = rows.select("x").mapInArrow(sum_up, "n long, summary binary").collect()
    points = []
    for values in together([np.frombuffer(r["summary"]).reshape(p, -1) for r in parts], [r["n"] for r in parts]):
        distinct = np.unique(values)[:-1]
        points.append(distinct if len(distinct) < bins else np.unique(values[np.linspace(0, QUANTILES, bins + 1).astype(int)[1:-1]]))
    return points


def _binned(rows: DataFrame, points: list[np.ndarray]) -> DataFrame:
    """Blocks of rows: for each a number, the bins of all features and the labels, as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held, n = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            together = np.hstack(held)
            return pa.RecordBatch.from_pydict({"block": [first], "bins": [together[:-1].tobytes()], "labels": [together[-1].tobytes()]})

        for batch in batches:
            if batch.num_rows:
                X = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                held.append(np.array([np.searchsorted(at, X[:, j]) for j, at in enumerate(points)] + [batch.column(1).to_numpy()], dtype=np.uint8))
                n += batch.num_rows
            if n >= BLOCK_ROWS:
                yield block()
                first, held, n = first + 1, [], 0
        if held:
            yield block()

    return stored(rows.mapInArrow(pack, "block long, bins binary, labels binary"), "binned-rows")


def _grown(rows: DataFrame, trees: int, depth: int, bins: int, seed: int) -> dict[str, np.ndarray]:
    """The nodes of all trees, as :class:`CountedForestModel` keeps them."""
    rows = rows.persist()
    top = rows.select(F.size("x")).first()
    if top is None:
        raise ValueError("a forest needs rows to learn from")
    p = top[0]
    tried = ceil(sqrt(p))
    points = _split_points(rows, p, bins)
    blocks = _binned(rows, points)
    rows.unpersist()
    seed %= 1 << 32
    # a row's weight in a tree is Poisson with mean 1, looked up by 16 random bits
    chances = np.cumsum([exp(-1) / factorial(i) for i in range(10)])
    weights = np.searchsorted(chances, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)
    # a leaf sends its rows to itself: no bin is above 255
    leaf = {"left": 0, "feature": 0, "bin": 255, "zeros": 0.0, "ones": 0.0}
    grown = [{c: np.array([v]) for c, v in leaf.items()} for _ in range(trees)]
    opened = [np.array([0])] * trees

    for level in range(max(depth, 1)):
        walks = [(t["left"], t["feature"], t["bin"], o) for t, o in zip(grown, opened)]

        def features_tried(tree: int, nodes: int) -> np.ndarray:
            return np.random.default_rng([seed, tree, level]).random((nodes, p)).argsort(axis=1)[:, :tried]

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # a value's bin and the row's class in one number: bin x 2 + class
            held = [(block, (np.frombuffer(b, np.uint8).reshape(p, -1).astype(np.uint16) * 2 + np.frombuffer(y, np.uint8)).ravel())
                    for batch in batches for block, b, y in zip(*(c.to_pylist() for c in batch.columns))]
            size = bins * 2
            for tree, (left, feature, split, opened) in enumerate(walks if held else []):
                if not len(opened):
                    continue
                number = np.full(len(left), -1)
                number[opened] = np.arange(len(opened))
                chosen, last = features_tried(tree, len(opened)), (split * 2 + 1).astype(np.uint16)
                counts = np.zeros(len(opened) * tried * size)
                for block, values in held:
                    n = len(values) // p
                    weight = weights.take(np.random.default_rng([seed, tree, block, 1]).integers(0, 1 << 16, n, np.uint16))
                    row = np.flatnonzero(weight)
                    at, start = np.zeros(len(row), int), feature * n
                    for _ in range(level):
                        at = left.take(at) + (values.take(start.take(at) + row) > last.take(at))
                    node = number.take(at)
                    here = np.flatnonzero(node >= 0)
                    node, row = node.take(here), row.take(here)
                    weight, first = weight.take(row).astype(float), node * (tried * size)
                    for i in range(tried):
                        found = np.bincount(values.take((chosen[:, i] * n).take(node) + row) + first, weight)
                        counts[i * size:i * size + len(found)] += found
                yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "counts": [counts.astype(np.int32).tobytes()]})

        def best(parts: pd.DataFrame) -> pd.DataFrame:
            tree = int(parts["tree"].iloc[0])
            counts = sum(np.frombuffer(c, np.int32).astype(float) for c in parts["counts"]).reshape(-1, tried, bins, 2)
            below = counts.cumsum(axis=2)
            both = below[:, :1, -1:]
            above = both - below

            def impurity(c: np.ndarray) -> np.ndarray:
                return 2 * c[..., 0] * c[..., 1] / np.maximum(c.sum(axis=-1), 1)

            gain = (impurity(both) - impurity(below) - impurity(above)).reshape(len(counts), -1)
            found, nodes = gain.argmax(axis=1), np.arange(len(counts))
            chosen = features_tried(tree, len(counts))[nodes, found // bins]
            lower = below.reshape(len(counts), -1, 2)[nodes, found]
            return pd.DataFrame({"tree": tree, "node": nodes, "feature": chosen, "bin": found % bins, "gain": gain[nodes, found], "zeros": both[:, 0, 0, 0],
                                 "ones": both[:, 0, 0, 1], "zeros_below": lower[:, 0], "ones_below": lower[:, 1]})

        splits = blocks.mapInArrow(count, "tree int, counts binary").groupBy("tree").applyInPandas(
            best, "tree int, node int, feature int, bin int, gain double, zeros double, ones double, zeros_below double, ones_below double").toArrow().to_pandas()
        by_tree = dict(tuple(splits.sort_values(["tree", "node"]).groupby("tree")))
        for i, tree in enumerate(grown):
            if i not in by_tree:
                continue
            found = by_tree[i]
            if level == 0:
                tree["zeros"], tree["ones"] = found["zeros"].to_numpy(), found["ones"].to_numpy()
            worth = (found["gain"] > 1e-9).to_numpy() & (depth > 0)
            found, parents, old = found[worth], opened[i][worth], len(tree["left"])
            children = old + 2 * np.arange(len(found))
            tree["left"][parents], tree["feature"][parents], tree["bin"][parents] = children, found["feature"], found["bin"]
            new = {"left": old + np.arange(2 * len(found)), "feature": np.zeros(2 * len(found), int), "bin": np.full(2 * len(found), 255)}
            for c in ("zeros", "ones"):
                new[c] = np.column_stack([found[f"{c}_below"], found[c] - found[f"{c}_below"]]).ravel()
            grown[i] = {c: np.concatenate([tree[c], new[c]]) for c in tree}
            opened[i] = old + np.flatnonzero((new["zeros"] > 0) & (new["ones"] > 0))
        if not any(map(len, opened)):
            break

    tree = np.repeat(np.arange(trees), [len(t["left"]) for t in grown])
    left, feature, split, zeros, ones = (np.concatenate([t[c] for t in grown]) for c in leaf)
    inner = split < 255
    threshold = np.array([points[f][b] if i else 0.0 for f, b, i in zip(feature, split, inner)])
    return {"tree": tree, "left": np.where(inner, left, -1), "feature": feature, "threshold": threshold, "share": ones / np.maximum(zeros + ones, 1)}


def forest_scorer(spark: SparkSession, model: Model, sizes: list[tuple[int, int]]) -> Callable[[np.ndarray], list[np.ndarray]]:
    """A function from a feature matrix to the class-1 probabilities under each (trees, depth) of ``sizes``.

    A probability is the mean, over the first ``trees`` trees, of the class-1 share of the training rows in the node a
    row reaches at ``depth`` or in a leaf above it.  The function uses only numpy and its own closure.
    """
    return _scorer(forest_nodes(spark, model), sizes)


def forest_nodes(spark: SparkSession, model: Model) -> pd.DataFrame:
    """One row per node, trees one after another; ``left`` and ``right`` count from 0 within a tree, and are negative for a leaf.

    The nodes of an MLlib forest come from its saved form; their number depends on trees and depth, not on the rows.
    """
    if isinstance(model, CountedForestModel):
        return model.nodes()
    path = f"{shared_dir(spark)}/creditlens/intermediate/forest-{uuid.uuid4().hex}"
    model.write().save(path)
    return spark.read.parquet(f"{path}/data").selectExpr(
        "treeID AS tree", "nodeData.id AS id", "nodeData.leftChild AS left", "nodeData.rightChild AS right", "nodeData.split.featureIndex AS feature",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold", "nodeData.impurityStats[1] / (nodeData.impurityStats[0] + nodeData.impurityStats[1]) AS share",
    ).toPandas().sort_values(["tree", "id"])


def laid_out(nodes: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """First node of each tree; then left and right child, feature, threshold and class-1 share of each node.  A leaf leads to itself."""
    # ids count from 0 within a tree: shifted by the tree's start they are positions in the table
    tree = nodes["tree"].to_numpy()
    roots = np.searchsorted(tree, np.arange(tree.max() + 1))
    inner = nodes["left"].to_numpy() >= 0
    here = np.arange(len(nodes))
    left, right = (np.where(inner, nodes[side].to_numpy() + roots[tree], here) for side in ("left", "right"))
    feature = np.where(inner, nodes["feature"].to_numpy(), 0)
    return roots, left, right, feature, nodes["threshold"].to_numpy(dtype=float), nodes["share"].to_numpy(dtype=float)


def _scorer(nodes: pd.DataFrame, sizes: list[tuple[int, int]]) -> Callable[[np.ndarray], list[np.ndarray]]:
    roots, left, right, feature, threshold, share = laid_out(nodes)
    deepest = max(depth for _, depth in sizes)

    def scores(X: np.ndarray) -> list[np.ndarray]:
        n = len(X)
        flat, row, start = np.ascontiguousarray(X.T).ravel(), np.arange(n), feature * n
        found = [np.zeros(n) for _ in sizes]
        for t, root in enumerate(roots):
            at = np.full(n, root)
            for level in range(deepest + 1):
                for total, (trees, depth) in zip(found, sizes):
                    if depth == level and t < trees:
                        total += share.take(at)
                if level < deepest:
                    below = flat.take(start.take(at) + row) <= threshold.take(at)
                    at = np.where(below, left.take(at), right.take(at))
        return [total / min(trees, len(roots)) for total, (trees, _) in zip(found, sizes)]

    return scores
