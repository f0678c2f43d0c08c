"""Ledger jobs: time parsing, per-customer collapse and scaling of the aggregates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators import customers as cust
from creditlens.operators import rfm
from creditlens.operators.scale import column_statistics, minmax_scale, standardize
from creditlens.sources.tables import read_table
from creditlens.workspace import output_path, run_path, stored


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall time, UTC instant and parse status of every ledger row's time text."""
    txns = read_table(spark, data_dir, "txns")
    return rfm.parsed_times(
        txns.select("txn_id", "ingested_at", "transaction_datetime")
    ).select("txn_id", "ingested_at", "transaction_datetime", "wall_time", "utc_time", "parse_ok")


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row with its time text replaced by the wall time and four calendar parts."""
    txns = read_table(spark, data_dir, "txns").select(
        "txn_id", "customer_id", "ingested_at", "transaction_datetime", "transaction_amount")
    return cust.with_calendar_parts(txns)


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per transaction: re-deliveries removed, unreadable times set aside.

    The clean table and the quarantine replace those of the previous run.
    """
    clean, bad = cust.cleaned(cust.first_deliveries(read_table(spark, data_dir, "txns")))
    clean.write.mode("overwrite").parquet(output_path(spark, data_dir, "ledger", "clean"))
    bad.write.mode("overwrite").parquet(output_path(spark, data_dir, "ledger", "quarantine"))
    return clean


def snapshot_date(spark: SparkSession, data_dir: str, snapshot: dt.datetime | None = None) -> DataFrame:
    """Latest parsed UTC time plus 24 hours (or the given snapshot), with the parsed-row count."""
    txns = read_table(spark, data_dir, "txns").select("transaction_datetime")
    return rfm.snapshot_of(rfm.parsed_times(txns), snapshot)


def elapsed_days(spark: SparkSession, data_dir: str, snapshot: dt.datetime | None = None) -> DataFrame:
    """Whole days from each customer's latest parsed time to the snapshot."""
    txns = read_table(spark, data_dir, "txns").select("customer_id", "transaction_datetime")
    return rfm.elapsed_days_per_customer(rfm.parsed_times(txns), snapshot)


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, mean, count and sample std of each customer's amounts."""
    return cust.customer_aggregates(read_table(spark, data_dir, "txns"))


def first_row_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivered ledger row of each customer (NULL customer included)."""
    return cust.first_row_per_customer(read_table(spark, data_dir, "txns"))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivered row of each customer with the four amount aggregates."""
    return cust.customer_features(read_table(spark, data_dir, "txns"))


def customer_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-input rows before cleaning (features plus calendar parts of the kept row)."""
    return cust.customer_feature_rows(read_table(spark, data_dir, "txns"))


def feature_label_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight scoring features as an array and the kept row's target, per customer."""
    table = cust.customer_feature_table(read_table(spark, data_dir, "txns").select(*cust.SOURCE_COLUMNS[:5], "target"))
    return cust.feature_label_projection(table)


def _aggregate_columns() -> list[str]:
    return list(cust.AGGREGATE_COLUMNS)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer aggregates standardized with mean and population std."""
    agg = stored(cust.customer_aggregates(read_table(spark, data_dir, "txns")), "customer-aggregates")
    return standardize(agg, _aggregate_columns())


def minmax_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer aggregates rescaled to 0..1 by their minimum and maximum."""
    agg = stored(cust.customer_aggregates(read_table(spark, data_dir, "txns")), "customer-aggregates")
    return minmax_scale(agg, _aggregate_columns())


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted scaling statistics of the customer aggregates, also saved for scoring."""
    agg = cust.customer_aggregates(read_table(spark, data_dir, "txns"))
    stats = column_statistics(agg, _aggregate_columns())
    path = run_path(spark, data_dir, "fitted", "scaler_statistics")
    stats.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every column of the customer feature table: key, target, time, numeric, categorical, other."""
    from creditlens.operators.cleaning import column_roles as roles

    table = cust.customer_feature_table(read_table(spark, data_dir, "txns"))
    return roles(spark, table)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement states what the query above returns, over views named like
# the tables; tests compare the Spark result with it.

# parsed time text of the rows of a relation (DuckDB regular expressions, exact calendar check)
def parsed_sql(source: str) -> str:
    return r"""
WITH g AS (
  SELECT *,
    regexp_extract(transaction_datetime,
      '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:(Z)|([+-])(\d{2}):(\d{2}))?)?\z',
      ['y','mo','d','h','mi','s','z','sg','oh','om']) AS p,
    regexp_matches(transaction_datetime,
      '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:(Z)|([+-])(\d{2}):(\d{2}))?)?\z') AS m
  FROM """ + source + r"""
), w AS (
  SELECT *,
    CASE WHEN m AND coalesce(nullif(p.h, ''), '00')::INT < 24 AND coalesce(nullif(p.mi, ''), '00')::INT < 60
              AND coalesce(nullif(p.s, ''), '00')::INT < 60
         THEN try_cast(p.y || '-' || p.mo || '-' || p.d || ' ' || coalesce(nullif(p.h, ''), '00') || ':'
                       || coalesce(nullif(p.mi, ''), '00') || ':' || coalesce(nullif(p.s, ''), '00') AS TIMESTAMP)
    END AS wall_time,
    (CASE WHEN p.sg = '-' THEN -1 ELSE 1 END)
      * (coalesce(nullif(p.oh, ''), '0')::INT * 60 + coalesce(nullif(p.om, ''), '0')::INT) AS off_min
  FROM g
)
SELECT * EXCLUDE (p, m, off_min), wall_time - to_minutes(off_min) AS utc_time,
  CASE WHEN transaction_datetime IS NULL OR transaction_datetime = '' THEN NULL ELSE wall_time IS NOT NULL END
    AS parse_ok
FROM w
"""


PARSED_TXNS_SQL = parsed_sql("txns")

PARSE_TIMESTAMP_SQL = f"""
SELECT txn_id, ingested_at, transaction_datetime, wall_time, utc_time, parse_ok FROM ({PARSED_TXNS_SQL})
"""

TEMPORAL_FEATURES_SQL = f"""
SELECT txn_id, customer_id, ingested_at, wall_time AS transaction_datetime, transaction_amount,
  hour(wall_time)::INT AS transaction_hour, day(wall_time)::INT AS transaction_day,
  month(wall_time)::INT AS transaction_month, year(wall_time)::INT AS transaction_year
FROM ({PARSED_TXNS_SQL})
"""

CLEAN_LEDGER_SQL = f"""
WITH d AS (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at) AS rn,
             count(*) OVER (PARTITION BY txn_id) AS n_deliveries
           FROM ({PARSED_TXNS_SQL}))
SELECT * REPLACE (CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS transaction_amount,
    CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
    nullif(regexp_replace(lower(product_category), '^\\s+|\\s+$', '', 'g'), '') AS product_category), utc_time AS event_time
FROM d WHERE rn = 1 AND parse_ok IS DISTINCT FROM FALSE
"""

SNAPSHOT_DATE_SQL = f"""
SELECT max(utc_time) + INTERVAL 1 DAY AS snapshot, count(utc_time) AS n_parsed FROM ({PARSED_TXNS_SQL})
"""

ELAPSED_DAYS_SQL = f"""
WITH p AS ({PARSED_TXNS_SQL}),
snap AS (SELECT max(utc_time) + INTERVAL 1 DAY AS snapshot FROM p),
c AS (SELECT customer_id, max(utc_time) AS last_time FROM p WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, last_time,
  floor((epoch_us(snapshot) - epoch_us(last_time)) / 86400000000.0)::BIGINT AS elapsed_days
FROM c, snap
"""

CUSTOMER_AGGREGATES_SQL = """
WITH t AS (SELECT customer_id, CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS a
           FROM txns WHERE customer_id IS NOT NULL)
SELECT customer_id, coalesce(sum(a), 0.0) AS total_amount, avg(a) AS avg_amount, count(a) AS transaction_count,
  stddev_samp(a) AS std_amount
FROM t GROUP BY customer_id
"""

FIRST_ROW_PER_CUSTOMER_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at, txn_id) AS rn FROM txns)
WHERE rn = 1
"""

CUSTOMER_FEATURES_SQL = f"""
WITH f AS ({FIRST_ROW_PER_CUSTOMER_SQL}), a AS ({CUSTOMER_AGGREGATES_SQL})
SELECT f.*, a.total_amount, a.avg_amount, a.transaction_count, a.std_amount
FROM f LEFT JOIN a ON f.customer_id = a.customer_id
"""

CUSTOMER_FEATURE_ROWS_SQL = f"""
SELECT customer_id, txn_id, wall_time AS transaction_datetime,
  CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS transaction_amount,
  product_category, memo, total_amount, avg_amount, transaction_count, std_amount,
  hour(wall_time)::INT AS transaction_hour, day(wall_time)::INT AS transaction_day,
  month(wall_time)::INT AS transaction_month, year(wall_time)::INT AS transaction_year
FROM ({parsed_sql("(" + CUSTOMER_FEATURES_SQL + ")")})
"""

STANDARD_SCALE_SQL = f"""
WITH a AS ({CUSTOMER_AGGREGATES_SQL}),
s AS (SELECT avg(total_amount) m1, stddev_pop(total_amount) s1, avg(avg_amount) m2, stddev_pop(avg_amount) s2,
             avg(transaction_count) m3, stddev_pop(transaction_count) s3, avg(std_amount) m4,
             stddev_pop(std_amount) s4 FROM a)
SELECT customer_id,
  CASE WHEN total_amount IS NULL THEN NULL WHEN s1 = 0 THEN 0.0 ELSE (total_amount - m1) / s1 END AS total_amount,
  CASE WHEN avg_amount IS NULL THEN NULL WHEN s2 = 0 THEN 0.0 ELSE (avg_amount - m2) / s2 END AS avg_amount,
  CASE WHEN transaction_count IS NULL THEN NULL WHEN s3 = 0 THEN 0.0 ELSE (transaction_count - m3) / s3 END
    AS transaction_count,
  CASE WHEN std_amount IS NULL THEN NULL WHEN s4 = 0 THEN 0.0 ELSE (std_amount - m4) / s4 END AS std_amount
FROM a, s
"""

MINMAX_SCALE_SQL = f"""
WITH a AS ({CUSTOMER_AGGREGATES_SQL}),
s AS (SELECT min(total_amount) l1, max(total_amount) h1, min(avg_amount) l2, max(avg_amount) h2,
             min(transaction_count) l3, max(transaction_count) h3, min(std_amount) l4, max(std_amount) h4 FROM a)
SELECT customer_id,
  CASE WHEN total_amount IS NULL THEN NULL WHEN h1 = l1 THEN 0.0 ELSE (total_amount - l1) / (h1 - l1) END
    AS total_amount,
  CASE WHEN avg_amount IS NULL THEN NULL WHEN h2 = l2 THEN 0.0 ELSE (avg_amount - l2) / (h2 - l2) END AS avg_amount,
  CASE WHEN transaction_count IS NULL THEN NULL WHEN h3 = l3 THEN 0.0
       ELSE (transaction_count - l3) / (h3 - l3) END AS transaction_count,
  CASE WHEN std_amount IS NULL THEN NULL WHEN h4 = l4 THEN 0.0 ELSE (std_amount - l4) / (h4 - l4) END AS std_amount
FROM a, s
"""

SCALER_STATISTICS_SQL = f"""
WITH a AS ({CUSTOMER_AGGREGATES_SQL}),
l AS (UNPIVOT (SELECT total_amount, avg_amount, transaction_count::DOUBLE AS transaction_count, std_amount FROM a)
      ON total_amount, avg_amount, transaction_count, std_amount INTO NAME column_name VALUE v)
SELECT column_name, count(v) AS n_values, avg(v) AS mean, stddev_pop(v) AS std_pop, min(v) AS min_value,
  max(v) AS max_value
FROM l GROUP BY column_name
"""
