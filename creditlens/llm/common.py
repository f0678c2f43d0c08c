"""Helpers shared by the text operators: lineage cuts and small column expressions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.workspace import shared_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder every executor can read, and read it back.

    Later uses read the table instead of repeating the work, and a lost executor
    costs only the tasks it was running.
    """
    path = f"{shared_dir(df.sparkSession)}/creditlens/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, UPPER.lower())


#: Most ids that are broadcast to filter a table (16 MB); beyond it the join shuffles.
BROADCAST_IDS = 1_000_000
#: The same for row keys, which take about six times the room (25 MB).
BROADCAST_KEYS = 250_000


def filter_by_id(docs: DataFrame, ids: DataFrame, keep: bool) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``ids`` (``keep``) or is not (else), each row once.

    The ids are counted first: while they are few, the texts stay where they are.  A null id is
    never in ``ids``.
    """
    return _filtered(docs, ids, F.col("of.doc_id"), keep, BROADCAST_IDS)


def row_key(table: str = "") -> Column:
    """Key of a document's row: its ``doc_id``, which may be null or repeated, with a hash of its text.

    Whatever is decided by the text alone holds for all rows that share a key.  Keys without an id
    sort last.
    """
    doc_id, text = F.col(f"{table}doc_id"), F.col(f"{table}text")
    return F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), F.xxhash64(text).alias("text"))


def filter_by_key(docs: DataFrame, keys: DataFrame, keep: bool) -> DataFrame:
    """As ``filter_by_id``, by the ``row_key`` of each row: null and repeated ids are told apart by their texts."""
    return _filtered(docs, keys, row_key("of."), keep, BROADCAST_KEYS)


def _filtered(docs: DataFrame, listed: DataFrame, own: Column, keep: bool, most: int) -> DataFrame:
    listed = saved(listed.select(F.col(listed.columns[0]).alias("listed")).distinct(), "listed")
    few = listed.count() <= most
    return docs.alias("of").join(
        (F.broadcast(listed) if few else listed).alias("by"), own == F.col("by.listed"), "left_semi" if keep else "left_anti")
