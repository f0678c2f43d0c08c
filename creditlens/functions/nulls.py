"""Missing-value handling: NaN is treated as NULL everywhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def nan_to_null(col: Column | str) -> Column:
    """NULL where the value is NaN, otherwise the value itself."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def as_double(df: DataFrame, name: str) -> Column:
    """The column as a double with NaN turned into NULL."""
    return nan_to_null(F.col(name).cast("double"))


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the value is NULL, or NaN for floating columns."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.col(name).isNull() | F.isnan(F.col(name))
    return F.col(name).isNull()


def null_count(df: DataFrame, names: list[str]) -> Column:
    """Number of missing values among ``names`` in each row."""
    total = F.lit(0)
    for name in names:
        total = total + is_missing(df, name).cast("int")
    return total
