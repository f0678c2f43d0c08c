"""Standard (population std) and min-max scaling, as functions and as fitted MLlib stages.

MLlib's StandardScaler uses the sample std and its MinMaxScaler maps a
constant column to 0.5; both differ from what the feature job needs, so the
statistics are computed here with one aggregate and applied as arithmetic.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.nulls import nan_to_null
from creditlens.operators.ranks import exact_quantiles


def column_statistics(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: non-null count, mean, population std, min and max (one pass)."""
    aggs = []
    for c in cols:
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_pop(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__n").alias("n_values"),
                    F.col(f"{c}__mean").alias("mean"),
                    F.col(f"{c}__std").alias("std_pop"),
                    F.col(f"{c}__min").alias("min_value"),
                    F.col(f"{c}__max").alias("max_value"),
                )
                for c in cols
            ]
        )
    )
    return wide.select(stack.alias("s")).select("s.*")


def _z(col: Column, mean: float | None, std: float | None) -> Column:
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(col.isNotNull(), F.lit(0.0))
    return (col - F.lit(mean)) / F.lit(std)


def _minmax(col: Column, lo: float | None, hi: float | None) -> Column:
    if lo is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(col.isNotNull(), F.lit(0.0))
    return (col - F.lit(lo)) / F.lit(hi - lo)


def _stats_dict(df: DataFrame, cols: list[str]) -> dict[str, tuple]:
    # one small row per column: the fitted state that comes to the driver
    return {
        r["column_name"]: (r["mean"], r["std_pop"], r["min_value"], r["max_value"])
        for r in column_statistics(df, cols).collect()
    }


def standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - mean) / population std for each of ``cols``; a constant column gives 0."""
    stats = _stats_dict(df, cols)
    return df.select(
        *[
            _z(nan_to_null(F.col(c).cast("double")), stats[c][0], stats[c][1]).alias(c)
            if c in cols
            else F.col(c)
            for c in df.columns
        ]
    )


def minmax_scale(df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - min) / (max - min) for each of ``cols``, unclipped; a constant column gives 0."""
    stats = _stats_dict(df, cols)
    return df.select(
        *[
            _minmax(nan_to_null(F.col(c).cast("double")), stats[c][2], stats[c][3]).alias(c)
            if c in cols
            else F.col(c)
            for c in df.columns
        ]
    )


class _HasColumns(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to transform", TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


class MedianStandardScaler(Estimator, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Fill NULL with the column median, then standardize with mean and population std.

    Statistics come from the rows the stage is fitted on; the fitted model
    keeps them as parameters, so they are saved and reloaded with a pipeline
    and applied by column name to any later input.  ``relativeError`` 0 gives
    the exact median; a positive value switches to ``percentile_approx``.
    """

    relativeError = Param(Params._dummy(), "relativeError", "0 for exact median", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, relativeError: float = 0.0):
        super().__init__()
        self._setDefault(relativeError=0.0)
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "MedianStandardScalerModel":
        cols = self.getInputCols()
        err = self.getOrDefault(self.relativeError)
        medians = median_values(dataset, cols, err)
        filled = dataset.select(
            *[F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(medians[c])).alias(c) for c in cols]
        )
        stats = _stats_dict(filled, cols)
        model = MedianStandardScalerModel(
            inputCols=cols,
            medians=[medians[c] for c in cols],
            means=[stats[c][0] for c in cols],
            stds=[stats[c][1] for c in cols],
        )
        return model


class MedianStandardScalerModel(Model, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted medians, means and population stds, applied by column name."""

    medians = Param(Params._dummy(), "medians", "fill values", TypeConverters.toList)
    means = Param(Params._dummy(), "means", "means after filling", TypeConverters.toList)
    stds = Param(Params._dummy(), "stds", "population stds after filling", TypeConverters.toList)

    @keyword_only
    def __init__(self, *, inputCols=None, medians=None, means=None, stds=None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        med = self.getOrDefault(self.medians)
        mean = self.getOrDefault(self.means)
        std = self.getOrDefault(self.stds)
        exprs = {}
        for c, md, mu, sd in zip(cols, med, mean, std):
            filled = F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(md).cast("double"))
            exprs[c] = F.coalesce(_z(filled, mu, sd), F.lit(0.0)).alias(c)
        return dataset.select(*[exprs.get(c, F.col(c)) for c in dataset.columns])


def median_values(df: DataFrame, cols: list[str], relative_error: float = 0.0) -> dict[str, float | None]:
    """Median of each column's non-null values: exact, or approximate when ``relative_error`` > 0."""
    if relative_error > 0:
        acc = max(1, int(round(1.0 / relative_error)))
        aggs = [
            F.percentile_approx(nan_to_null(F.col(c).cast("double")), F.lit(0.5), acc).alias(c) for c in cols
        ]
    else:
        return {c: q[0] for c, q in exact_quantiles(df, cols, [0.5]).items()}
    row = df.agg(*aggs).first()
    return {c: (None if row[c] is None else float(row[c])) for c in cols}
