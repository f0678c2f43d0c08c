"""Streaming scorer: validate and score requests as they arrive, exactly once.

The request table is read as a file stream with its schema fixed at start,
so a body is parsed by the same rules in every micro-batch.  The champion is
loaded once, before the stream starts.  Each batch is read once, and its scores
and rejects are written together into the batch's own folder.  A batch that
runs again after a stop replaces that folder, so neither output loses or repeats
a row.  No state is kept across rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.requests import validated
from creditlens.operators.training import score
from creditlens.workspace import path_exists

ANSWER_SCHEMA = ("request_id bigint, received_at timestamp_ntz, customer_id bigint, errors string, risk_score double, predicted int, "
                 "batch bigint, outcome string")


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """A folder stays as it is; a single file becomes a glob matching exactly that file.

    The file stream source watches folders (or globs); landing folders are the
    normal case, and a lone file is served through a one-name ``{name}`` glob.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The request files at ``path`` as a stream, schema taken once from the files at start."""
    schema = spark.read.parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(_as_stream_path(spark, path))
    )


def answered(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Every request with its score, or with the errors for which it is rejected."""
    accepted = F.col("errors").isNull()
    scored = score(model, validated(requests), ["request_id", "received_at", "customer_id", "errors"])
    return scored.select(
        "request_id", "received_at", "customer_id", "errors", F.when(accepted, F.col("risk_score")).alias("risk_score"),
        F.when(accepted, F.col("predicted")).alias("predicted"), F.when(accepted, "scores").otherwise("rejects").alias("outcome"))


def run_stream_scoring(spark: SparkSession, model: PipelineModel, source: str, out_dir: str,
                       available_now: bool = True, timeout_s: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Start (or resume) scoring the request files at ``source``; returns all (scores, rejects) so far.

    With ``available_now`` the stream processes everything present and stops;
    otherwise it keeps running until ``timeout_s`` elapses.
    """
    answers = f"{out_dir}/answers"

    def keep(batch: DataFrame, number: int) -> None:
        answered(model, batch).write.mode("overwrite").partitionBy("outcome").parquet(f"{answers}/batch={number}")

    writer = request_stream(spark, source).writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(keep)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()
    query.awaitTermination(timeout_s)
    query.stop()
    found = spark.read.schema(ANSWER_SCHEMA).parquet(answers) if path_exists(spark, answers) else spark.createDataFrame([], ANSWER_SCHEMA)
    scores = found.where("outcome = 'scores'").select("request_id", "received_at", "customer_id", "risk_score", "predicted")
    return scores, found.where("outcome = 'rejects'").select("request_id", "received_at", "errors")
