"""The labelling job: RFM metrics, clustering and the proxy high-risk flag.

Outputs written under the session's shared folder:
  labels/quarantine      ledger rows whose time text fails strict parsing
  labels/clusters        one row per clustered customer
  labels/centres         one row per cluster (the saved centres)
  labels/labelled        one row per profiled customer with its flag
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import rfm
from creditlens.plans.ledger import PARSED_TXNS_SQL
from creditlens.sources.tables import ingested_before, read_table
from creditlens.workspace import run_path, stored


@dataclass
class LabelRun:
    rfm: DataFrame
    clusters: DataFrame
    centres: DataFrame
    labelled: DataFrame
    quarantined: int


def _strict_rfm(spark: SparkSession, data_dir: str, snapshot: dt.datetime | None, age_days: int = 0) -> tuple[DataFrame, DataFrame]:
    txns = ingested_before(read_table(spark, data_dir, "txns"), age_days).select(
        "txn_id", "customer_id", "ingested_at", "transaction_amount", "transaction_datetime"
    )
    # both parts read the parsed rows, so the time text is parsed once; only rows set aside need these columns
    parsed = rfm.parsed_times(txns).withColumns({
        c: F.when(~F.col("parse_ok"), F.col(c)) for c in ("txn_id", "ingested_at", "transaction_datetime", "wall_time")})
    kept, bad = rfm.split_parsed(stored(parsed, "parsed-ledger"))
    return rfm.rfm_metrics(kept, snapshot), bad


def rfm_metrics(spark: SparkSession, data_dir: str, snapshot: dt.datetime | None = None) -> DataFrame:
    """Recency, frequency and monetary value of every transacting customer (strict time parsing)."""
    metrics, bad = _strict_rfm(spark, data_dir, snapshot)
    qpath = run_path(spark, data_dir, "labels", "quarantine")
    bad.write.parquet(qpath)
    spark.read.parquet(qpath).agg(F.count("*").alias("n_quarantined")).write.parquet(f"{qpath}-count")
    return metrics


def rfm_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized RFM of customers with a recency: the clustering input."""
    return rfm.rfm_standardized(rfm_metrics(spark, data_dir))


def run_labelling(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    seed: int = 42,
    snapshot: dt.datetime | None = None,
    age_days: int = 0,
) -> LabelRun:
    """Run the whole labelling job and write its tables; returns them read back.

    ``age_days`` leaves out the newest ledger rows, to label customers as of that many days ago.
    """
    metrics, bad = _strict_rfm(spark, data_dir, snapshot, age_days)
    qpath = run_path(spark, data_dir, "labels", "quarantine")
    bad.select("txn_id", "customer_id", "ingested_at", "transaction_datetime").write.mode(
        "overwrite"
    ).parquet(qpath)
    quarantined = spark.read.parquet(qpath).count()

    mpath = run_path(spark, data_dir, "labels", "rfm")
    metrics.write.mode("overwrite").parquet(mpath)
    metrics = spark.read.parquet(mpath)

    z = rfm.rfm_standardized(metrics)
    clusters = rfm.kmeans_clusters(z, k=k, seed=seed)
    cpath = run_path(spark, data_dir, "labels", "clusters")
    clusters.write.mode("overwrite").parquet(cpath)
    clusters = spark.read.parquet(cpath)

    centres = rfm.cluster_centres(clusters, metrics)
    cepath = run_path(spark, data_dir, "labels", "centres")
    centres.write.mode("overwrite").parquet(cepath)
    centres = spark.read.parquet(cepath)

    flagged = clusters.join(
        F.broadcast(centres.select("cluster", "is_high_risk")), "cluster"
    ).select("customer_id", "cluster", F.col("is_high_risk").cast("int").alias("_flag"))
    profiles = read_table(spark, data_dir, "customer_profiles").select("customer_id")
    labelled = (
        profiles.join(metrics, "customer_id", "left")
        .join(flagged, "customer_id", "left")
        .select(
            "customer_id", "recency", "frequency", "monetary", "cluster",
            F.coalesce(F.col("_flag"), F.lit(0)).cast("int").alias("is_high_risk"),
        )
    )
    lpath = run_path(spark, data_dir, "labels", "labelled")
    labelled.write.mode("overwrite").parquet(lpath)
    return LabelRun(metrics, clusters, centres, spark.read.parquet(lpath), quarantined)


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k = 3, seed 42) clusters of standardized RFM, numbered by descending risk."""
    return run_labelling(spark, data_dir).clusters


def rfm_cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, centre, risk score and SSE of each RFM cluster, the high-risk one marked."""
    return run_labelling(spark, data_dir).centres


def proxy_risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The proxy high-risk label of every profiled customer."""
    return run_labelling(spark, data_dir).labelled


# ---------------------------------------------------------------- reference SQL (DuckDB)

# strict parsing: rows whose non-empty time text fails are left out; rows without a customer too
RFM_METRICS_SQL = f"""
WITH p AS (SELECT * FROM ({PARSED_TXNS_SQL}) WHERE parse_ok IS DISTINCT FROM false AND customer_id IS NOT NULL),
snap AS (SELECT max(utc_time) + INTERVAL 1 DAY AS snapshot FROM p),
c AS (SELECT customer_id, max(utc_time) AS last_time,
        count(CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END) AS frequency,
        coalesce(sum(CASE WHEN isnan(transaction_amount) THEN NULL ELSE transaction_amount END), 0.0) AS monetary
      FROM p GROUP BY customer_id)
SELECT customer_id, floor((epoch_us(snapshot) - epoch_us(last_time)) / 86400000000.0)::BIGINT AS recency,
  frequency, monetary
FROM c, snap
"""

RFM_STANDARDIZED_SQL = f"""
WITH r AS (SELECT customer_id, recency::DOUBLE AS r, frequency::DOUBLE AS f, monetary AS m
           FROM ({RFM_METRICS_SQL}) WHERE recency IS NOT NULL),
s AS (SELECT avg(r) mr, stddev_pop(r) sr, avg(f) mf, stddev_pop(f) sf, avg(m) mm, stddev_pop(m) sm FROM r)
SELECT customer_id,
  CASE WHEN sr = 0 THEN 0.0 ELSE (r - mr) / sr END AS z_recency,
  CASE WHEN sf = 0 THEN 0.0 ELSE (f - mf) / sf END AS z_frequency,
  CASE WHEN sm = 0 THEN 0.0 ELSE (m - mm) / sm END AS z_monetary
FROM r, s
"""
