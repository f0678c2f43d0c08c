"""Validation of scoring-request bodies: eight numeric features in a JSON object.

A body passes when it is a JSON object in which each of the eight feature
keys (exact, case-sensitive) is present, not null, and either a JSON number
or a string holding a decimal number (white space around it allowed).  Other
keys are ignored; key order and layout do not matter; a repeated key takes
its last value.

Parsing is JVM-side: the body is read as the only element of an array, which
fails on anything after the object, and ``from_json`` with every feature declared as text keeps
the raw token of each value (a number keeps its digits, a string its
content), which one pattern then checks before the cast to double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUEST_FEATURES = (
    "total_amount", "avg_amount", "transaction_count", "std_amount",
    "transaction_hour", "transaction_day", "transaction_month", "transaction_year",
)
# a decimal number, optionally signed, with optional fraction and exponent, white space around it
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
BODY_SCHEMA = "struct<" + ", ".join(f"`{f}`: string" for f in REQUEST_FEATURES) + ">"


def _field_ok(raw: Column) -> Column:
    return raw.isNotNull() & raw.rlike(NUMBER_PATTERN)


def validated(df: DataFrame, body: str = "body") -> DataFrame:
    """``df`` plus ``valid``, ``errors`` and the eight features as doubles (NULL unless valid)."""
    listed = F.from_json(
        F.concat(F.lit("["), F.col(body), F.lit("]")), f"array<{BODY_SCHEMA}>",
        {"mode": "PERMISSIVE", "allowSingleQuotes": "false"},
    )
    # a column of its own, or every use of a feature would parse the body again
    out = df.withColumn("_listed", listed)
    parsed = F.get("_listed", F.lit(0))
    is_object = F.col(body).rlike(r"(?s)^\s*\{.*\}\s*$") & (F.size("_listed") == 1) & parsed.isNotNull()
    raw = {f: parsed.getField(f) for f in REQUEST_FEATURES}
    failing = F.array_compact(F.array(*[F.when(~_field_ok(raw[f]), F.lit(f)) for f in REQUEST_FEATURES]))
    errors = F.when(~F.coalesce(is_object, F.lit(False)), F.lit("body")).otherwise(
        F.when(F.size(failing) > 0, F.array_join(failing, ","))
    )
    out = out.withColumn("_errors", errors)
    valid = F.col("_errors").isNull()
    values = [
        F.when(valid, F.trim(raw[f]).try_cast("double")).alias(f) for f in REQUEST_FEATURES
    ]
    return out.select(*df.columns, valid.alias("valid"), F.col("_errors").alias("errors"), *values)
