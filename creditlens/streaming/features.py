"""Customer features kept current while ledger rows arrive, each transaction counted once.

The stream's keyed state remembers every transaction's first delivery, so repeats are recognised however late
they come.  Each batch then adds one small row for each customer it touches: count, mean, spread and latest time, which
can be merged in any grouping.  A batch that runs again after a stop replaces its own rows, so nothing is lost or
counted twice.  A customer with a third of all rows costs one row a batch like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.nulls import nan_to_null
from creditlens.functions.times import parse_time
from creditlens.operators.customers import AMOUNT, KEY, TIME_TEXT
from creditlens.workspace import path_exists

#: After so many batches their rows are merged into one table, which bounds what a reader has to merge.
MERGE_EVERY = 50
PARTS_SCHEMA = f"{KEY} bigint, n bigint, total double, mean double, spread double, last_time timestamp_ntz, first bigint, last bigint"


def new_transactions(txns: DataFrame) -> DataFrame:
    """Of a stream of ledger rows, each transaction's first delivery, in the batch in which it comes.

    Rows must arrive in the order of ``ingested_at``.  The state has a row for every transaction ever seen: give the
    session the RocksDB state store, which keeps it on disk.
    """
    # the same in all tasks of a batch, also when it runs again
    batch_time = F.current_timestamp()
    rows = txns.select("txn_id", "ingested_at", KEY, AMOUNT, TIME_TEXT).withColumn("arrived", batch_time)
    first = F.min_by(F.struct(KEY, AMOUNT, TIME_TEXT), "ingested_at")
    kept = rows.groupBy("txn_id").agg(first.alias("row"), F.min("arrived").alias("arrived"))
    return kept.where(F.col("arrived") == batch_time).select("row.*")


def summed(rows: DataFrame) -> DataFrame:
    """One mergeable row for each non-null customer of some transactions; NaN amounts count as missing."""
    amount = nan_to_null(F.col(AMOUNT).cast("double"))
    return rows.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(amount).alias("n"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("total"), F.coalesce(F.avg(amount), F.lit(0.0)).alias("mean"),
        F.coalesce(F.var_pop(amount) * F.count(amount), F.lit(0.0)).alias("spread"), F.max(parse_time(TIME_TEXT)["utc_time"]).alias("last_time"))


def merged(parts: DataFrame) -> DataFrame:
    """One row for each customer from its few rows of ``summed`` or ``merged``."""
    grouped = parts.groupBy(KEY).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.coalesce(F.try_divide(F.sum(F.col("n") * F.col("mean")), F.sum("n")), F.lit(0.0)).alias("mean"),
        F.max("last_time").alias("last_time"), F.collect_list(F.struct("n", "mean", "spread")).alias("of"))
    # spread around the common mean: within each part, and of the parts' means
    spread = F.aggregate("of", F.lit(0.0), lambda total, x: total + x["spread"] + x["n"] * (x["mean"] - F.col("mean")) * (x["mean"] - F.col("mean")))
    return grouped.select(KEY, "n", "total", "mean", spread.alias("spread"), "last_time")


def current_parts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest merged table and the rows of the batches after it."""
    if not path_exists(spark, f"{out_dir}/parts"):
        return spark.createDataFrame([], PARTS_SCHEMA)
    parts = spark.read.schema(PARTS_SCHEMA).parquet(f"{out_dir}/parts")
    merged_to = parts.where("first = 0").agg(F.max("last")).first()[0]
    merged_to = -1 if merged_to is None else merged_to
    return parts.where((F.col("first") > merged_to) | ((F.col("first") == 0) & (F.col("last") == merged_to)))


def current_features(spark: SparkSession, out_dir: str) -> DataFrame:
    """The feature table as of the last finished batch: amount aggregates and latest time of every customer."""
    some, several = F.col("n") > 0, F.col("n") > 1
    return merged(current_parts(spark, out_dir)).select(
        KEY, F.col("total").alias("total_amount"), F.when(some, F.col("total") / F.col("n")).alias("avg_amount"), F.col("n").alias("transaction_count"),
        F.when(several, F.sqrt(F.col("spread") / F.greatest(F.col("n") - 1, F.lit(1)))).alias("std_amount"), "last_time")


def run_live_features(txns: DataFrame, out_dir: str, timeout_s: float | None = None) -> DataFrame:
    """Process the stream ``txns`` from where the last run on ``out_dir`` stopped; returns the current feature table.

    Without ``timeout_s`` everything present is processed; with it, the stream goes on as rows arrive and stops after
    that many seconds.
    """
    spark = txns.sparkSession

    def keep(batch: DataFrame, number: int) -> None:
        summed(batch).write.mode("overwrite").parquet(f"{out_dir}/parts/first={number}/last={number}")
        if number and number % MERGE_EVERY == 0:
            merged(current_parts(batch.sparkSession, out_dir)).write.mode("overwrite").parquet(f"{out_dir}/parts/first=0/last={number}")

    writer = new_transactions(txns).writeStream.outputMode("update").option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(keep)
    query = (writer.trigger(availableNow=True) if timeout_s is None else writer.trigger(processingTime="5 seconds")).start()
    query.awaitTermination(timeout_s)
    query.stop()
    return current_features(spark, out_dir)
