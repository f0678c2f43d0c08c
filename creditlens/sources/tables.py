"""Reading the workload's Parquet tables from a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("txns", "customer_profiles", "feed_lines", "score_requests", "holdout_scores", "loans", "instalments", "repayments")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Parquet scans let Catalyst push filters and column pruning into the read,
    so jobs select only what they need and the scan reads only those columns.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ingested_before(txns: DataFrame, days: int) -> DataFrame:
    """Ledger rows ingested at least ``days`` days before the latest one; all rows for 0."""
    latest = txns.agg(F.max("ingested_at")).first()[0] if days else None
    if latest is None:
        return txns
    return txns.where(F.col("ingested_at") <= F.lit(str(latest - dt.timedelta(days=days))).cast("timestamp_ntz"))
