"""Labelled training samples: bounded, reproducible, and kept apart from held-out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(id_col: str, modulus: int) -> Column:
    """CRC-32 of the id's text modulo ``modulus``: a split that does not depend on other rows."""
    return F.crc32(F.col(id_col).cast("string")) % modulus


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, learnable: Column, max_rows: int,
) -> DataFrame:
    """Text and 0/1 label of at most ``max_rows`` documents whose id satisfies ``learnable``.

    Rows are taken in the order of a hash of the id, so the sample is random with respect to
    the text and the same on every run.  It is chosen on ids and labels alone; only then are
    the chosen texts read.  Labels that are null or neither 0 nor 1 are left out.  Returns
    ``turn`` (position in the sample), ``text`` and ``label``.
    """
    ids = (
        labels.where(F.col(label_col).isin(0, 1) & learnable)
        .select(F.col("doc_id").alias("labelled"), F.col(label_col).cast("int").alias("label"))
        .dropDuplicates(["labelled"])
        .withColumn("turn", F.xxhash64("labelled"))
        .orderBy("turn").limit(max_rows)
    )
    texts = docs.select("doc_id", "text")
    return texts.join(F.broadcast(ids), F.col("doc_id") == F.col("labelled")).select("turn", "text", "label")
