"""Exploratory profile of the raw ledger: each section as its own job, and the combined report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import daily_profile as daily
from creditlens.operators import profiling as prof
from creditlens.operators.ranks import number_counts
from creditlens.sources.tables import read_table
from creditlens.workspace import output_path, path_exists, run_path, stored

# numeric ledger columns that are not identifiers
NUMERIC = ["country_code", "transaction_amount", "value", "pricing_strategy", "target"]
# text ledger columns
TEXT = ["currency_code", "provider_id", "product_id", "product_category", "channel_id",
        "transaction_datetime", "memo"]
PREVIEW_COLUMNS = ["txn_id", "customer_id", "transaction_amount", "transaction_datetime", "product_category",
                   "channel_id", "memo", "target", "ingested_at"]
APPROX_ERROR = 0.001


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txns")


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts, type and non-null count of every ledger column."""
    return prof.overview(_txns(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, exact quartiles and range of each numeric ledger column."""
    return prof.numeric_summary(_txns(spark, data_dir), NUMERIC)


def approx_profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """As profile_numeric with bounded-memory approximate quartiles (rank error 0.1%)."""
    return prof.numeric_summary(_txns(spark, data_dir), NUMERIC, APPROX_ERROR)


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, distinct count, top value and its count for each text ledger column."""
    return prof.categorical_summary(_txns(spark, data_dir), TEXT)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins per numeric ledger column."""
    return prof.histogram(_txns(spark, data_dir), NUMERIC)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric ledger columns."""
    return prof.correlation_matrix(_txns(spark, data_dir), NUMERIC)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percentage of each ledger column that has any, most first."""
    return prof.missing_report(_txns(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, fences, whiskers and outlier counts of each numeric ledger column."""
    return prof.box_stats(_txns(spark, data_dir), NUMERIC)


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics from approximate quartiles; whiskers and outlier counts exact for those fences."""
    return prof.box_stats(_txns(spark, data_dir), NUMERIC, APPROX_ERROR)


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger values outside their column's box-plot fences, with txn_id and ingested_at."""
    txns = _txns(spark, data_dir)
    box = prof.box_stats(txns, NUMERIC)
    return prof.outlier_rows(txns, box, NUMERIC, ["txn_id", "ingested_at"])


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five ledger rows in delivery order."""
    return prof.preview(_txns(spark, data_dir), ["ingested_at", "txn_id"], PREVIEW_COLUMNS)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent values of each text ledger column."""
    return prof.top_values(_txns(spark, data_dir), TEXT)


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty values per text column from sketches of bounded size, for full-scale profiling."""
    return prof.approx_top_values(_txns(spark, data_dir), TEXT)


def approx_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null count and approximate distinct count (HyperLogLog++) of every ledger column."""
    return prof.approx_distinct(_txns(spark, data_dir))


def incremental_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger's profile up to the end of each day, from stored summaries of the days.

    Only rows from the latest stored day on are read; that day, which may have grown, is summarised again.
    """
    txns, path = _txns(spark, data_dir), output_path(spark, data_dir, "profile", "by-day")
    if path_exists(spark, path):
        latest = spark.read.parquet(path).agg(F.max("day")).first()[0]
        txns = txns.where(F.col("ingested_at") >= F.lit(str(latest)).cast("timestamp_ntz")) if latest else txns
    daily.update_summaries(txns, "ingested_at", NUMERIC, path)
    return stored(daily.running_profile(spark.read.parquet(path)), "running-profile")


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per ledger column; every section is also written as its own table."""
    txns = _txns(spark, data_dir)
    base = run_path(spark, data_dir, "profile")
    # each serves several sections, which then need not read the ledger
    known, numbers = stored(prof.totals(txns, NUMERIC), "ledger-totals"), number_counts(txns, NUMERIC)
    found, counts = prof.quartiles(txns, NUMERIC, counts=numbers), stored(prof.value_counts(txns, TEXT), "value-counts")
    sections = {
        "overview": prof.overview(txns, known),
        "numeric": prof.numeric_summary(txns, NUMERIC, found=found, known=known),
        "categorical": prof.categorical_summary(txns, TEXT, counts),
        "histogram": prof.histogram(txns, NUMERIC, known=known, counts=numbers),
        "correlation": prof.correlation_matrix(txns, NUMERIC, known),
        "missing": prof.missing_report(txns, known),
        "box": prof.box_stats(txns, NUMERIC, found=found, counts=numbers),
        "top_values": prof.top_values(txns, TEXT, counts=counts),
        "preview": prof.preview(txns, ["ingested_at", "txn_id"], PREVIEW_COLUMNS),
    }
    sections["outliers"] = prof.outlier_rows(txns, sections["box"], NUMERIC, ["txn_id", "ingested_at"])
    for name, frame in sections.items():
        frame.write.mode("overwrite").parquet(f"{base}/{name}")
    read = {name: spark.read.parquet(f"{base}/{name}") for name in sections}
    missing_all = prof.missing_counts(txns, known).select("column_name", "n_missing", "pct_missing")
    num = read["numeric"].select("column_name", "mean", "std", "min", F.col("q50").alias("median"), "max")
    box = read["box"].select("column_name", "n_outliers")
    cat = read["categorical"].select("column_name", "n_distinct", "top", "top_freq")
    return (
        read["overview"].select("column_name", "position", "data_type", "non_null")
        .join(missing_all, "column_name", "left")
        .join(num, "column_name", "left")
        .join(box, "column_name", "left")
        .join(cat, "column_name", "left")
        .select(
            "column_name", F.col("position").cast("int"), "data_type", "non_null",
            F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing"),
            F.coalesce("pct_missing", F.lit(0.0)).alias("pct_missing"),
            "mean", "std", "min", "median", "max", "n_outliers", "n_distinct", "top", "top_freq",
        )
        .orderBy("position")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
_NUMERIC_LONG = """(UNPIVOT (SELECT txn_id, ingested_at, country_code::DOUBLE AS country_code,
    CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS transaction_amount,
    CASE WHEN isnan(value) THEN NULL ELSE value END AS value, pricing_strategy::DOUBLE AS pricing_strategy,
    target::DOUBLE AS target FROM txns)
  ON country_code, transaction_amount, value, pricing_strategy, target INTO NAME column_name VALUE v)"""

_TEXT_LONG = """(UNPIVOT (SELECT currency_code, provider_id, product_id, product_category, channel_id,
    transaction_datetime, memo FROM txns)
  ON currency_code, provider_id, product_id, product_category, channel_id, transaction_datetime, memo
  INTO NAME column_name VALUE value)"""

PROFILE_NUMERIC_SQL = f"""
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM {_NUMERIC_LONG} GROUP BY column_name
"""

MISSING_REPORT_SQL = """
WITH l AS (UNPIVOT (SELECT
    count(*) - count(txn_id) AS txn_id, count(*) - count(batch_id) AS batch_id,
    count(*) - count(account_id) AS account_id, count(*) - count(customer_id) AS customer_id,
    count(*) - count(currency_code) AS currency_code, count(*) - count(country_code) AS country_code,
    count(*) - count(provider_id) AS provider_id, count(*) - count(product_id) AS product_id,
    count(*) - count(product_category) AS product_category, count(*) - count(channel_id) AS channel_id,
    count(*) FILTER (WHERE transaction_amount IS NULL OR isnan(transaction_amount)) AS transaction_amount,
    count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS value,
    count(*) - count(transaction_datetime) AS transaction_datetime,
    count(*) - count(pricing_strategy) AS pricing_strategy, count(*) - count(memo) AS memo,
    count(*) - count(target) AS target, count(*) - count(ingested_at) AS ingested_at, count(*) AS _rows
  FROM txns) ON COLUMNS(* EXCLUDE (_rows)) INTO NAME column_name VALUE n_missing)
SELECT column_name, n_missing::BIGINT AS n_missing, 100.0 * n_missing / _rows AS pct_missing,
  row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS rank
FROM l WHERE n_missing > 0
"""

BOX_STATS_SQL = f"""
WITH l AS {_NUMERIC_LONG},
q AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM l GROUP BY column_name),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.column_name, q1, median, q3, iqr, lower_fence, upper_fence,
  min(v) FILTER (WHERE v >= lower_fence) AS lower_whisker, max(v) FILTER (WHERE v <= upper_fence) AS upper_whisker,
  count(v) FILTER (WHERE v < lower_fence OR v > upper_fence) AS n_outliers
FROM f JOIN l USING (column_name)
GROUP BY ALL
"""

OUTLIER_ROWS_SQL = f"""
WITH l AS {_NUMERIC_LONG}, b AS ({BOX_STATS_SQL})
SELECT l.column_name, l.txn_id, l.ingested_at, l.v AS value
FROM l JOIN b USING (column_name) WHERE l.v < b.lower_fence OR l.v > b.upper_fence
"""

HISTOGRAM_SQL = f"""
WITH l AS {_NUMERIC_LONG},
r AS (SELECT column_name, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
        CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM l GROUP BY column_name),
g AS (SELECT column_name, b AS bin, lo + (b - 1) * (hi - lo) / 30 AS lower, lo + b * (hi - lo) / 30 AS upper
      FROM r, range(1, 31) t(b))
SELECT g.column_name, g.bin::INT AS bin, g.lower, g.upper,
  count(l.v) FILTER (WHERE l.v >= g.lower AND (l.v < g.upper OR (g.bin = 30)))::BIGINT AS count
FROM g LEFT JOIN l ON l.column_name = g.column_name
GROUP BY ALL
"""

PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY ingested_at, txn_id)::INT AS ordinal, txn_id, customer_id, transaction_amount,
  transaction_datetime, product_category, channel_id, memo, target, ingested_at
FROM txns ORDER BY ingested_at, txn_id LIMIT 5
"""

TOP_VALUES_SQL = f"""
WITH c AS (SELECT column_name, value, count(*) AS count FROM {_TEXT_LONG} GROUP BY column_name, value),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rank
      FROM c)
SELECT column_name, rank::INT AS rank, value, count FROM r WHERE rank <= 20
"""

PROFILE_CATEGORICAL_SQL = f"""
WITH c AS (SELECT column_name, value, count(*) AS n FROM {_TEXT_LONG} GROUP BY column_name, value),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM c)
SELECT column_name, sum(n)::BIGINT AS count, count(*) AS n_distinct, max(value) FILTER (WHERE rk = 1) AS top,
  max(n) FILTER (WHERE rk = 1) AS top_freq
FROM r GROUP BY column_name
"""

CORRELATION_MATRIX_SQL = """
WITH t AS (SELECT country_code::DOUBLE AS country_code,
    CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END AS transaction_amount,
    CASE WHEN isnan(value) THEN NULL ELSE value END AS value, pricing_strategy::DOUBLE AS pricing_strategy,
    target::DOUBLE AS target FROM txns),
n AS (SELECT * FROM (VALUES ('country_code'), ('transaction_amount'), ('value'), ('pricing_strategy'), ('target'))
      v(c)),
l AS (SELECT a.c AS column_a, b.c AS column_b,
        CASE a.c WHEN 'country_code' THEN t.country_code WHEN 'transaction_amount' THEN t.transaction_amount
          WHEN 'value' THEN t.value WHEN 'pricing_strategy' THEN t.pricing_strategy ELSE t.target END AS x,
        CASE b.c WHEN 'country_code' THEN t.country_code WHEN 'transaction_amount' THEN t.transaction_amount
          WHEN 'value' THEN t.value WHEN 'pricing_strategy' THEN t.pricing_strategy ELSE t.target END AS y
      FROM t, n a, n b)
SELECT column_a, column_b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n_pairs,
  CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 AND regr_count(y, x) >= 2
       THEN least(1.0, greatest(-1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS correlation
FROM l GROUP BY column_a, column_b
"""
