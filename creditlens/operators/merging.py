"""One ledger from several sources: each transaction once, whatever its source and time format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.nulls import nan_to_null
from creditlens.functions.times import parse_time, time_by_pattern

COLUMNS = ("txn_id", "customer_id", "transaction_amount", "transaction_datetime", "product_category", "channel_id", "pricing_strategy", "memo")
#: Read after the formats of ``parse_time``, in this order.
TIME_PATTERNS = ("dd/MM/yyyy HH:mm",)


def _source(rows: DataFrame, origin: str, **order: Column) -> DataFrame:
    return rows.select("txn_id", F.struct(*order.values()).alias("place"), F.struct(F.lit(origin).alias("origin"), *COLUMNS[1:]).alias("row"))


def merged_ledger(txns: DataFrame, feed: DataFrame, patterns: tuple[str, ...] = TIME_PATTERNS) -> tuple[DataFrame, DataFrame]:
    """(one typed row per transaction, rows set aside) from the ledger and parsed partner files.

    A transaction's first ledger delivery counts; without one, its first feed row by file name and line.  So loading any row
    again changes nothing.  Times are in UTC, by the first format that fits the whole text; empty text gives NULL.
    Rows with another text, or without a transaction id, are set aside.  NaN amounts become NULL, and product
    categories lose case, outer white space and empty text.
    """
    never, nowhere = F.lit(None).cast("timestamp_ntz"), (F.lit(None).cast("string"), F.lit(None).cast("long"))
    places = ("rank", "ingested_at", "file_name", "line_no")

    def place(*values: Column) -> dict[str, Column]:
        return {name: value.alias(name) for name, value in zip(places, values, strict=True)}

    every = _source(txns, "ledger", **place(F.lit(0), F.col("ingested_at"), *nowhere)).unionByName(
        _source(feed, "feed", **place(F.lit(1), never, F.col("file_name"), F.col("line_no"))))
    # the smallest row of each transaction is found before anything is shuffled
    chosen = every.where("txn_id IS NOT NULL").groupBy("txn_id").agg(F.min_by(F.struct("place", "row"), "place").alias("first"))
    unnamed = every.where("txn_id IS NULL")
    text = F.col("transaction_datetime")
    time = F.coalesce(parse_time(text)["utc_time"], *(time_by_pattern(text, p) for p in patterns))
    timed = chosen.select("txn_id", "first.place", "first.row.*").withColumn("event_time", time)
    unread = F.col("event_time").isNull() & F.coalesce(text != "", F.lit(False))
    category = F.regexp_replace(F.lower("product_category"), r"^\s+|\s+$", "")
    rows = timed.where(~unread).select(
        "txn_id", "origin", "customer_id", nan_to_null("transaction_amount").alias("transaction_amount"), "event_time",
        F.when(category != "", category).alias("product_category"), "channel_id", "pricing_strategy", "memo")
    aside = timed.where(unread).select(F.lit("unreadable time").alias("reason"), "txn_id", "place.file_name", "place.line_no", text.alias("text")).unionByName(
        unnamed.select(F.lit("no transaction id").alias("reason"), "txn_id", "place.file_name", "place.line_no", F.col("row.transaction_datetime").alias("text")))
    return rows, aside
