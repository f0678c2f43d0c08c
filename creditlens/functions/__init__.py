"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from creditlens.functions.nulls import as_double, nan_to_null, null_count
from creditlens.functions.times import elapsed_days, parse_time, wall_time

__all__ = ["as_double", "nan_to_null", "null_count", "elapsed_days", "parse_time", "wall_time"]
