"""Scoring jobs: request validation, batch scoring of requests, and risk scores of every customer.

All scoring uses the saved champion of the training job, loaded once; it
carries its fitted fill values and scaling and binds the eight features by
name.  Scoring is a single shuffle-free stage over the request rows.

Outputs written under the session's shared folder:
  scoring/rejects          rejected requests with their errors
  scoring/scores           scores of the valid requests
  scoring/customer_scores  one score per profiled customer (replaced each run)
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import customers as cust
from creditlens.operators.explain import contributions
from creditlens.operators.requests import REQUEST_FEATURES, validated
from creditlens.operators.training import score
from creditlens.plans.training import champion_model
from creditlens.sources.tables import read_table
from creditlens.streaming.scorer import run_stream_scoring
from creditlens.workspace import output_path, run_path, settled, stored

KEY = "customer_id"
REQUEST_COLUMNS = ["request_id", "received_at", "valid", "errors", *REQUEST_FEATURES]
SCORE_COLUMNS = ["request_id", "received_at", "customer_id", "risk_score", "predicted"]


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring request with its typed features or the reasons it was rejected."""
    return validated(read_table(spark, data_dir, "score_requests")).select(*REQUEST_COLUMNS)


def score_requests(model: PipelineModel, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scores of valid requests, rejected requests with errors).  The checked requests are written once for both."""
    checked = stored(validated(requests), "checked-requests")
    rejects = checked.where(~F.col("valid")).select("request_id", "received_at", "errors")
    valid = checked.where(F.col("valid")).select("request_id", "received_at", KEY, *REQUEST_FEATURES)
    return score(model, valid, ["request_id", "received_at", KEY]), rejects


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion scores of every valid request (repeats kept); rejects written aside."""
    model = champion_model(spark, data_dir)
    scores, rejects = score_requests(model, read_table(spark, data_dir, "score_requests"))
    rejects.write.mode("overwrite").parquet(run_path(spark, data_dir, "scoring", "rejects"))
    path = run_path(spark, data_dir, "scoring", "scores")
    scores.select(*SCORE_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profiled customer with the eight features of its ledger, all NULL without activity."""
    feats = cust.scoring_rows(read_table(spark, data_dir, "txns")).withColumn("_active", F.lit(True))
    profiles = read_table(spark, data_dir, "customer_profiles").select(KEY)
    return profiles.join(feats, KEY, "left").select(
        KEY, F.coalesce(F.col("_active"), F.lit(False)).alias("has_activity"), *cust.SCORING_FEATURES
    )


def customer_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion score of every profiled customer from its ledger features (all NULL without activity)."""
    out = score(champion_model(spark, data_dir), _customer_rows(spark, data_dir), [KEY, "has_activity"])
    path = output_path(spark, data_dir, "scoring", "customer_scores")
    out.write.mode("overwrite").parquet(path)
    return settled(spark.read.parquet(path))


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each of the eight features raised or lowered every customer's champion score."""
    return contributions(champion_model(spark, data_dir), _customer_rows(spark, data_dir), KEY, list(cust.SCORING_FEATURES))


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests scored by the streaming job (resumable, exactly once), read back from its sink."""
    model = champion_model(spark, data_dir)
    source = f"{data_dir.rstrip('/')}/score_requests.parquet"
    scores, _ = run_stream_scoring(spark, model, source, output_path(spark, data_dir, "stream", model.uid))
    return scores
