"""Monitoring jobs: has the data moved since training, and do the proxy labels hold?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import customers as cust
from creditlens.operators.drift import population_stability
from creditlens.plans import labels
from creditlens.sources.tables import read_table
from creditlens.workspace import output_path, stored

KEY = "customer_id"


def feature_drift(spark: SparkSession, data_dir: str, trained_at: dt.datetime | None = None, threshold: float = 0.25) -> DataFrame:
    """Stability index of each scoring feature between the training snapshot and today.

    The snapshot holds the ledger rows ingested up to ``trained_at``, by default the time of the
    latest logged training scores.
    """
    txns = read_table(spark, data_dir, "txns")
    if trained_at is None:
        trained_at = read_table(spark, data_dir, "holdout_scores").agg(F.max("scored_at")).first()[0]
    training = stored(cust.scoring_rows(txns.where(F.col("ingested_at") <= F.lit(str(trained_at)).cast("timestamp_ntz"))), "training-features")
    current = stored(cust.scoring_rows(txns), "current-features")
    return population_stability(training, current, list(cust.SCORING_FEATURES), threshold)


def risk_migration(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Every customer's activity and proxy label now and ``days`` ago, each from its own clustering.

    The number of customers for each pair of labels is written beside it.
    """
    def run(age: int, when: str) -> DataFrame:
        labelled = labels.run_labelling(spark, data_dir, age_days=age).labelled
        return labelled.select(KEY, *(F.col(c).alias(f"{c}_{when}") for c in ("recency", "frequency", "monetary")),
                               F.col("is_high_risk").alias(f"high_risk_{when}"))

    after = run(0, "after")
    before = run(days, "before") if days else after.toDF(*(c.replace("_after", "_before") for c in after.columns))
    moved = stored(before.join(after, KEY), "risk-migration")
    moved.groupBy("high_risk_before", "high_risk_after").agg(F.count("*").alias("n_customers")).write.mode("overwrite").parquet(
        output_path(spark, data_dir, "monitoring", "risk_migration_counts"))
    return moved
