"""Partner-feed jobs and the CSV sink of the customer feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import customers as cust
from creditlens.operators.merging import merged_ledger
from creditlens.sources.csv_sink import read_csv, write_csv
from creditlens.sources.feed_csv import parse_feed
from creditlens.sources.tables import read_table
from creditlens.workspace import output_path, run_path, settled

FEATURE_ROWS_SCHEMA = (
    "customer_id bigint, txn_id bigint, transaction_datetime timestamp_ntz, transaction_amount double, "
    "product_category string, memo string, total_amount double, avg_amount double, "
    "transaction_count bigint, std_amount double, transaction_hour int, transaction_day int, "
    "transaction_month int, transaction_year int"
)
FEED_FEATURES_SCHEMA = (
    "customer_id bigint, txn_id bigint, file_name string, line_no bigint, total_amount double, "
    "avg_amount double, transaction_count bigint, std_amount double, transaction_hour int, "
    "transaction_day int, transaction_month int, transaction_year int"
)


def _parsed(spark: SparkSession, data_dir: str, write_quarantine: bool = True) -> DataFrame:
    lines = read_table(spark, data_dir, "feed_lines").select("file_name", "line_no", "line")
    rows, bad = parse_feed(lines)
    if write_quarantine:
        bad.write.mode("overwrite").parquet(run_path(spark, data_dir, "feeds", "quarantine"))
    return rows


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction rows from the partner CSV lines; malformed lines are quarantined."""
    return _parsed(spark, data_dir)


def merge_partner_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with the partners' transactions that it lacks, one typed row each.

    The merged ledger is written, and so are malformed lines, rows without a transaction id and rows with an unreadable time.
    """
    feed, malformed = parse_feed(read_table(spark, data_dir, "feed_lines").select("file_name", "line_no", "line"))
    rows, aside = merged_ledger(read_table(spark, data_dir, "txns"), feed)
    lines = malformed.select(F.lit("malformed line").alias("reason"), F.lit(None).cast("long").alias("txn_id"), "file_name", "line_no", F.col("line").alias("text"))
    aside.unionByName(lines).write.parquet(run_path(spark, data_dir, "ledger", "merged_quarantine"))
    path = run_path(spark, data_dir, "ledger", "merged")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def feed_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One aggregate row per customer from the partner feeds, kept row first in file order."""
    rows = _parsed(spark, data_dir)
    feats = cust.customer_features(rows, order_by=("file_name", "line_no"))
    feats = cust.with_calendar_parts(feats)
    out = feats.select(*[c.split(" ")[0] for c in FEED_FEATURES_SCHEMA.split(", ")])
    path = output_path(spark, data_dir, "feeds", "customer_features_csv")
    write_csv(out, path, "customer_id")
    return settled(read_csv(spark, path, FEED_FEATURES_SCHEMA))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer feature rows as headered CSV (replacing the folder) and read them back."""
    rows = cust.customer_feature_rows(read_table(spark, data_dir, "txns"))
    path = output_path(spark, data_dir, "sink", "customer_feature_rows_csv")
    write_csv(rows, path, "customer_id")
    return settled(read_csv(spark, path, FEATURE_ROWS_SCHEMA))
