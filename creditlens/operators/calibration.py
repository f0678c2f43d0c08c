"""Scores turned into probabilities by isotonic regression: neighbouring scores are pooled until rates never fall.

Pooling may start anywhere, so each piece of a group's sorted scores is pooled alone and only the resulting levels
meet in one task.  With outcomes 0 and 1 there are far fewer levels than scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.workspace import stored

LEVELS = "low double, high double, n long, events long"


def pooled(levels: pd.DataFrame) -> pd.DataFrame:
    """``levels`` (``low``, ``high``, ``n``, ``events``) in order of score, joined until event rates rise strictly."""
    stack: list[list] = []
    for low, high, n, events in levels.sort_values("low")[["low", "high", "n", "events"]].itertuples(index=False):
        stack.append([low, high, n, events])
        while len(stack) > 1 and stack[-2][3] * stack[-1][2] >= stack[-1][3] * stack[-2][2]:
            _, high, n, events = stack.pop()
            stack[-1][1:] = high, stack[-1][2] + n, stack[-1][3] + events
    return pd.DataFrame(stack, columns=["low", "high", "n", "events"])


def fit(scores: DataFrame, groups: list[str], score: str, outcome: str) -> DataFrame:
    """The calibration of every group: levels from ``low`` to ``high`` score with their event ``rate``.

    Rows with a NULL or NaN score are left out.  ``outcome`` is 1 for an event; any other value is none.
    """
    usable = scores.where(F.col(score).isNotNull() & ~F.isnan(score))
    counts = usable.groupBy(*groups, F.col(score).cast("double").alias("low")).agg(
        F.count("*").alias("n"), F.count_if(F.col(outcome) == 1).alias("events")).withColumn("high", F.col("low"))
    pieces = stored(counts.repartitionByRange(*groups, "low").withColumn("piece", F.spark_partition_id()), "score-pieces")

    def pool(keys: tuple, levels: pd.DataFrame) -> pd.DataFrame:
        out = pooled(levels)
        for at, (name, value) in enumerate(zip(groups, keys)):
            out.insert(at, name, pd.Series([value] * len(out), dtype=levels[name].dtype))
        return out

    schema = ", ".join([*(f"`{g}` {scores.schema[g].dataType.simpleString()}" for g in groups), LEVELS])
    parts = pieces.groupBy(*groups, "piece").applyInPandas(pool, schema)
    return parts.groupBy(*groups).applyInPandas(pool, schema).withColumn("rate", F.col("events") / F.col("n"))


def apply(scores: DataFrame, calibration: DataFrame, groups: list[str], score: str, name: str = "calibrated_score") -> DataFrame:
    """``scores`` with ``name``: the rate of the level that holds the score; between two levels, a value between theirs.

    Scores below the first level or above the last get its rate, and NULL, NaN and unknown groups NULL.  Levels are few
    for each group, so a score looks its place up in its group's sorted levels.
    """
    ladder = calibration.groupBy(*groups).agg(F.array_sort(F.collect_list(F.struct("low", "high", "rate"))).alias("_levels"))

    @F.pandas_udf("double")
    def place(values: pd.Series, lows: pd.Series, highs: pd.Series, rates: pd.Series) -> pd.Series:
        out = np.full(len(values), np.nan)
        for i, (value, low, high, rate) in enumerate(zip(values, lows, highs, rates)):
            if low is not None and value == value:
                # both ends of each level are known points of a line
                out[i] = np.interp(value, np.ravel((low, high), "F"), np.repeat(rate, 2))
        return pd.Series(out)

    joined = scores.join(ladder, groups, "left")
    found = place(F.col(score).cast("double"), "_levels.low", "_levels.high", "_levels.rate")
    return joined.withColumn(name, F.nanvl(found, F.lit(None).cast("double"))).drop("_levels")
