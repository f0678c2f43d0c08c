"""Exact running totals and quantiles without a task that holds a whole column.

Distinct values are range-partitioned in sorted order, so each piece is a stretch of
neighbouring values.  The few piece totals say how much lies below a piece; inside it a
window does the rest.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce
from itertools import accumulate
from math import ceil, floor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.nulls import nan_to_null
from creditlens.workspace import stored


def _pieces(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with the number of their sorted piece, written once so that it never changes."""
    return stored(rows.repartitionByRange(*order).withColumn("_piece", F.spark_partition_id()), "sorted-pieces")


def running_totals(rows: DataFrame, keys: list[str], order: list[str], amount: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``amount`` over rows of the same ``keys`` that come earlier in ``order``.

    Rows must differ in ``keys`` and ``order``.  NULL keys form a group; NULLs sort first.
    """
    pieces = _pieces(rows, [*keys, *order])
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    # one row per group and piece
    offsets = pieces.groupBy(*keys, "_piece").agg(F.sum(amount).alias("_sum")).withColumn(
        "_offset", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    inside = Window.partitionBy(*keys, "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = pieces.withColumn("_local", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    same = reduce(lambda a, b: a & b, (F.col(f"row.{k}").eqNullSafe(F.col(f"piece.{k}")) for k in [*keys, "_piece"]))
    return local.alias("row").join(offsets.alias("piece"), same).select(
        *(F.col(f"row.{c}") for c in rows.columns), (F.col("row._local") + F.col("piece._offset")).alias(name))


def quantiles_of_counts(counts: DataFrame, fractions: list[float]) -> dict[str, list[float]]:
    """Interpolated quantiles of every column in a table of ``column_name``, ``value`` and its row count ``n``.

    A quantile lies at position fraction x (rows - 1), between its two neighbours.  Only the
    pieces that hold a wanted position are ranked.
    """
    return _quantiles_of_pieces(_pieces(counts.select("column_name", "value", "n"), ["column_name", "value"]), fractions)


def _quantiles_of_pieces(pieces: DataFrame, fractions: list[float]) -> dict[str, list[float]]:
    sizes: dict[str, list[tuple[int, int]]] = {}
    for r in pieces.groupBy("column_name", "_piece").agg(F.sum("n").alias("n")).orderBy("column_name", "_piece").collect():
        sizes.setdefault(r["column_name"], []).append((r["_piece"], r["n"]))
    positions, wanted = {}, set()
    for column, parts in sizes.items():
        ends = list(accumulate(n for _, n in parts))
        positions[column] = [(ends[-1] - 1) * f for f in fractions]
        for rank in {side(p) for p in positions[column] for side in (floor, ceil)}:
            at = bisect_right(ends, rank)
            wanted.add((column, parts[at][0], rank, rank - (ends[at - 1] if at else 0)))
    if not wanted:
        return {}
    # at most two ranks for each column and fraction
    ranks = F.broadcast(pieces.sparkSession.createDataFrame(sorted(wanted), "column_name string, _piece int, rank long, _at long"))
    inside = Window.partitionBy("column_name", "_piece").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    needed = pieces.join(ranks.select("column_name", "_piece").distinct(), ["column_name", "_piece"], "left_semi")
    found = needed.withColumn("_to", F.sum("n").over(inside)).join(ranks, ["column_name", "_piece"]).where(
        (F.col("_at") < F.col("_to")) & (F.col("_at") >= F.col("_to") - F.col("n")))
    value = {(r["column_name"], r["rank"]): r["value"] for r in found.select("column_name", "rank", "value").collect()}

    def between(column: str, position: float) -> float:
        low, high = value[column, floor(position)], value[column, ceil(position)]
        return low if low == high else (ceil(position) - position) * low + (position - floor(position)) * high

    return {column: [between(column, p) for p in places] for column, places in positions.items()}


def number_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """How many rows ``n`` have each non-null ``value`` of each column (``column_name``), written once in sorted pieces."""
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("value")) for c in cols))
    counts = df.select(F.explode(values).alias("s")).select("s.*").where("value IS NOT NULL").groupBy("column_name", "value").agg(
        F.count("*").alias("n"))
    return _pieces(counts, ["column_name", "value"])


def exact_quantiles(df: DataFrame, cols: list[str], fractions: list[float], counts: DataFrame | None = None) -> dict[str, list[float | None]]:
    """Exact quantiles of the non-null values of each column; NULLs for a column without any.

    ``counts`` holds the ``number_counts`` where they are known already.
    """
    found = _quantiles_of_pieces(number_counts(df, cols) if counts is None else counts, fractions)
    return {c: found.get(c, [None] * len(fractions)) for c in cols}
