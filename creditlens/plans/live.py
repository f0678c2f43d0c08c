"""Jobs that follow the ledger as it grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.streaming.features import run_live_features
from creditlens.streaming.scorer import request_stream


def live_customer_features(spark: SparkSession, landing: str, out_dir: str, files_at_once: int = 1) -> DataFrame:
    """Amount features of every customer over the ledger files in ``landing``, brought up to date.

    Files are taken in the order in which they arrived, ``files_at_once`` in a batch; only rows of the same batch may be out of
    order.  ``out_dir`` holds the progress and the features; a later call
    on it reads only new files.
    """
    return run_live_features(request_stream(spark, landing, files_at_once), out_dir)
