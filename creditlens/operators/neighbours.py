"""Exact nearest-neighbour imputation without comparing every incomplete row with every donor.

The distance of two rows is sqrt(p / m x sum of squared differences) over the m columns that both have.
For one missing column it depends only on the donor's values in the columns that the incomplete row has,
the donor's point.  Of donors with the same point only those with the smallest keys can be chosen, so
points and not rows are compared, and each distinct incomplete row is answered once.

One column may be wide (many distinct values, like an income); the others are narrow (levels, whole years).
Points that agree in the narrow columns form a line, sorted by the wide one.  On each line only the points
next to the incomplete row's own place can be among the nearest.  Lines are cut into pieces at the same wide
values.  A piece also gets the points just outside it, so each task answers its incomplete rows alone.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.nulls import nan_to_null
from creditlens.workspace import stored

NEIGHBOURS = 5
#: Points in a piece, on average.
PIECE_POINTS = 100_000
#: Incomplete rows answered in one block of arrays.
BLOCK_ROWS = 10_000
NO_KEY = np.iinfo(np.int64).max


def impute_nearest(df: DataFrame, key: str, cols: list[str], wide: str, block: tuple[Column, ...] = (), k: int = NEIGHBOURS) -> DataFrame:
    """``key`` and ``cols`` as doubles, each NULL replaced by the column's mean over the ``k`` nearest rows that have it.

    Ties go to the smaller ``key`` (a whole number); fewer rows are used where fewer exist.  With ``block``,
    neighbours agree in these expressions, NULL matching only NULL.  Without a neighbour the column's mean over
    all rows is taken; a column without any value stays NULL.  NaN counts as NULL.  ``wide`` is the column with many
    distinct values: the work grows with the rows, times the distinct combinations of the other columns.
    """
    values = F.array(*(nan_to_null(F.col(c).cast("double")) for c in cols))
    of = F.to_json(F.struct(*(b.alias(f"b{i}") for i, b in enumerate(block)))) if block else F.lit("")
    rows = stored(df.select(F.col(key).alias("key"), of.alias("of"), values.alias("point")), "points")
    fills = _answers(rows, len(cols), cols.index(wide), k)
    means = rows.agg(*(F.avg(F.col("point")[i]) for i in range(len(cols)))).first()
    same = (F.col("row.of") == F.col("fill.of")) & (F.col("row.point") == F.col("fill.point"))
    return rows.alias("row").join(fills.alias("fill"), same, "left").select(F.col("row.key").alias(key), *(
        F.coalesce(F.col("row.point")[i], F.col(f"fill.fill{i}"), F.lit(means[i]).cast("double")).alias(c) for i, c in enumerate(cols)))


def _question(column: int, known: tuple[int, ...]) -> int:
    """Number for "which value has ``column``, given the ``known`` columns?"."""
    return column << 16 | sum(1 << j for j in known)


def _answers(rows: DataFrame, p: int, wide: int, k: int) -> DataFrame:
    """One row for each distinct incomplete point: ``of``, ``point`` and ``fill0``, ``fill1``, ... (NULL without a neighbour)."""
    has = [F.col("point")[j].isNotNull() for j in range(p)]
    questions = [(i, known) for i in range(p) for n in range(1, p) for known in combinations([j for j in range(p) if j != i], n)]

    def when_known(i: int, known: tuple[int, ...]) -> Column:
        return reduce(lambda a, b: a & b, (has[j] if j in known else ~has[j] for j in range(p)))

    asked = F.filter(F.array(*(F.when(when_known(i, known), F.lit(_question(i, known))) for i, known in questions)), lambda q: q.isNotNull())
    queries = stored(rows.select("of", "point").distinct().select("of", "point", F.explode(asked).alias("question")), "incomplete-points")
    wanted = {r[0] for r in queries.select("question").distinct().collect()}
    questions = [q for q in questions if _question(*q) in wanted]
    if not questions:
        fills = ", ".join(f"fill{i} double" for i in range(p))
        return rows.sparkSession.createDataFrame([], f"of string, point array<double>, {fills}")

    # what each row can tell: its value, at the point that the question looks at
    told = F.filter(F.array(*(F.when(has[i] & reduce(lambda a, b: a | b, (has[j] for j in known)), F.struct(
        F.lit(_question(i, known)).alias("question"), F.array(*(F.col("point")[j] if j in known else F.lit(None).cast("double") for j in range(p))).alias("at"),
        F.col("point")[i].alias("value"))) for i, known in questions)), lambda t: t.isNotNull())
    line = ["question", "of", "narrow"]
    narrow = F.concat(F.slice("at", 1, wide), F.slice("at", wide + 2, p), F.array(F.when(F.col("at")[wide].isNull(), 0.0)))
    smallest = Window.partitionBy("question", "of", "at").orderBy("key")
    points = stored(
        rows.where("key IS NOT NULL").select("key", "of", F.explode(told).alias("t")).select("key", "of", "t.*")
        .withColumn("rank", F.row_number().over(smallest)).where(F.col("rank") <= k)
        .groupBy("question", "of", "at").agg(F.array_sort(F.collect_list(F.struct("key", "value"))).alias("donors"))
        .select("question", "of", "at", narrow.alias("narrow"), F.col("at")[wide].alias("place"), F.col("donors.key").alias("keys"), F.col("donors.value").alias("values")),
        "donor-points")

    pieces = ceil(points.count() / PIECE_POINTS)
    ends = sorted(set(points.where("place IS NOT NULL").approxQuantile("place", [i / pieces for i in range(1, pieces)], 0.1 / pieces))) if pieces > 1 else []
    everywhere = F.sequence(F.lit(0), F.lit(len(ends)))
    own = stored(points.where("place IS NOT NULL").withColumn("piece", _piece(F.col("place"), ends)), "points-in-pieces")
    inside, along = Window.partitionBy(*line, "piece"), Window.partitionBy(*line).orderBy("place")
    edges = own.withColumns({"low": F.row_number().over(inside.orderBy("place")), "high": F.row_number().over(inside.orderBy(F.desc("place")))}).where(
        (F.col("low") <= k) | (F.col("high") <= k))
    # a point is needed until k others lie between
    reach = F.sequence(F.coalesce(F.lag("piece", k).over(along), F.lit(0)), F.coalesce(F.lead("piece", k).over(along), F.lit(len(ends))))
    outside = edges.withColumn("to", reach).withColumn("to", F.explode("to")).where("to <> piece").withColumn("piece", F.col("to"))
    placeless = points.where("place IS NULL").withColumn("piece", F.explode(everywhere))
    need = ["piece", "question", "of", "narrow", "at", "keys", "values"]
    donors = own.select(need).union(outside.select(need)).union(placeless.select(need))
    queries = queries.withColumn("piece", F.coalesce(_piece(F.col("point")[wide], ends), F.lit(0)))

    def answer(donors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        lines = {}
        for (question, of, _), points in donors.assign(narrow=donors["narrow"].map(bytes)).groupby(["question", "of", "narrow"], sort=False):
            lines.setdefault((question, of), []).append(_Line(points, wide, k))
        found = []
        for (question, of), rows in queries.groupby(["question", "of"], sort=False):
            for start in range(0, len(rows), BLOCK_ROWS):
                part = rows.iloc[start : start + BLOCK_ROWS]
                fill = nearest_means(np.array(part["point"].to_list(), float), lines.get((question, of), []), wide, k)
                found.append(pd.DataFrame({"of": of, "point": part["point"], "column": question >> 16, "fill": fill}))
        return pd.concat(found) if found else pd.DataFrame({"of": [], "point": [], "column": [], "fill": []}, dtype=object)

    found = donors.groupBy("piece").cogroup(queries.groupBy("piece")).applyInPandas(answer, "of string, point array<double>, column int, fill double")
    fill = nan_to_null("fill")
    return found.groupBy("of", "point").agg(*(F.max(F.when(F.col("column") == i, fill)).alias(f"fill{i}") for i in range(p)))


def _piece(place: Column, ends: list[float]) -> Column:
    """Number of the piece that holds a wide value."""
    if not ends:
        return F.when(place.isNotNull(), F.lit(0))

    @F.pandas_udf("int")
    def find(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, places.to_numpy(), side="left"))

    return F.when(place.isNotNull(), find(F.coalesce(place, F.lit(0.0))))


class _Line:
    """Points that agree in the narrow columns, by their wide value; each has up to k keys and values."""

    def __init__(self, points: pd.DataFrame, wide: int, k: int) -> None:
        at = np.array(points["at"].to_list(), float)
        order = np.argsort(at[:, wide], kind="stable")
        self.at, self.keys, self.values = at[order], np.full((len(at), k), NO_KEY), np.zeros((len(at), k))
        for to, of in enumerate(order):
            n = len(points["keys"].iloc[of])
            self.keys[to, :n], self.values[to, :n] = points["keys"].iloc[of], points["values"].iloc[of]


def nearest_means(points: np.ndarray, lines: list[_Line], wide: int, k: int) -> np.ndarray:
    """Mean value of the k nearest donors of each point, NaN for a point without any."""
    n, p = points.shape
    distance, keys, values = np.full((n, k), np.inf), np.full((n, k), NO_KEY), np.zeros((n, k))
    for line in lines:
        shared = np.flatnonzero(~np.isnan(line.at[0]))
        if wide in shared:
            index = np.searchsorted(line.at[:, wide], points[:, wide])[:, None] + np.arange(-k, k)
        else:
            index = np.zeros((n, 1), int)
        exists, index = (index >= 0) & (index < len(line.at)), index.clip(0, len(line.at) - 1)
        squares = sum((points[:, j, None] - line.at[index, j]) ** 2 for j in shared)
        away = np.where(exists, np.sqrt(p / len(shared) * squares), np.inf)
        away = np.where(line.keys[index] == NO_KEY, np.inf, away[:, :, None]).reshape(n, -1)
        distance, keys = np.hstack([distance, away]), np.hstack([keys, line.keys[index].reshape(n, -1)])
        values = np.hstack([values, line.values[index].reshape(n, -1)])
        first = np.lexsort((keys, distance), axis=1)[:, :k]
        distance, keys, values = (np.take_along_axis(x, first, 1) for x in (distance, keys, values))
    found = np.isfinite(distance)
    return np.where(found.any(1), (values * found).sum(1) / np.maximum(found.sum(1), 1), np.nan)
