"""Evaluation jobs over logged holdout scores: metrics, AUC, leaderboard history, champion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import calibration as isotonic
from creditlens.operators import metrics as M
from creditlens.sources.tables import read_table
from creditlens.workspace import output_path, stored

KEYS = ["run_id", "family"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of each run and family's logged predictions."""
    return M.classification_metrics(_scores(spark, data_dir), KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each run and family's logged risk scores."""
    return M.roc_auc(_scores(spark, data_dir), KEYS)


def leaderboard(scores: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """One row per group: its logged params, the four classification metrics and AUC."""
    params = scores.groupBy(*keys).agg(F.first("params").alias("params"))
    return (
        params.join(M.classification_metrics(scores, keys), keys)
        .join(M.roc_auc(scores, keys).select(*keys, "roc_auc"), keys)
        .select(*keys, "params", "n_test", "accuracy", "precision", "recall", "f1", "roc_auc")
    )


def append_to_history(spark: SparkSession, board: DataFrame, path: str) -> DataFrame:
    """Add ``board`` to the run history at ``path``; runs already present are replaced.

    The history is partitioned by run_id and written with dynamic partition
    overwrite, so only the partitions of the runs being written change.
    """
    board.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path)
    # the type of a partition folder's name is guessed on read
    return spark.read.parquet(path).withColumn("run_id", F.col("run_id").cast(board.schema["run_id"].dataType))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard rows per run and family, appended to (and replacing runs in) the history."""
    board = leaderboard(_scores(spark, data_dir))
    path = output_path(spark, data_dir, "leaderboard", "history")
    history = append_to_history(spark, board, path)
    runs = board.select("run_id").distinct()
    cols = ["run_id", "family", "params", "n_test", "accuracy", "precision", "recall", "f1", "roc_auc"]
    return history.join(runs, "run_id", "left_semi").select(*cols)


def select_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's champion family by test AUC, logistic regression winning ties."""
    return M.pick_champion(leaderboard(_scores(spark, data_dir)), ["run_id"])


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Can scores be read as probabilities?  Mean score against observed high-risk rate by decile."""
    return M.calibration(_scores(spark, data_dir), KEYS)


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged risk scores as probabilities: within a run and family, observed high-risk rates that rise with the score.

    The calibration is saved, and so is its squared error on a fifth of the customers when fitted on the others.  Rows with a
    NaN score are left out.
    """
    scores = _scores(spark, data_dir).where(~F.isnan("risk_score")).select(*KEYS, "customer_id", "label", "risk_score")
    kept_out = F.crc32(F.col("customer_id").cast("string")) % 5 == 0
    trial = isotonic.apply(scores.where(kept_out), isotonic.fit(scores.where(~kept_out), KEYS, "risk_score", "label"), KEYS, "risk_score")
    event = (F.col("label") == 1).cast("int")
    errors = trial.groupBy(*KEYS).agg(F.count("calibrated_score").alias("n_kept_out"), F.avg((F.col("risk_score") - event) ** 2).alias("error_before"),
                                      F.avg((F.col("calibrated_score") - event) ** 2).alias("error_after"))
    errors.write.mode("overwrite").parquet(output_path(spark, data_dir, "calibration", "errors"))
    fitted = stored(isotonic.fit(scores, KEYS, "risk_score", "label"), "calibration")
    fitted.write.mode("overwrite").parquet(output_path(spark, data_dir, "calibration", "levels"))
    return isotonic.apply(scores, fitted, KEYS, "risk_score").select(*KEYS, "customer_id", "risk_score", "calibrated_score")


# ---------------------------------------------------------------- reference SQL (DuckDB)
CLASSIFICATION_METRICS_SQL = """
WITH c AS (SELECT run_id, family, count(*) AS n, count(*) FILTER (WHERE predicted = label) AS ok,
             count(*) FILTER (WHERE predicted = 1 AND label = 1) AS tp, count(*) FILTER (WHERE predicted = 1) AS pp,
             count(*) FILTER (WHERE label = 1) AS ap
           FROM holdout_scores GROUP BY run_id, family)
SELECT run_id, family, n AS n_test, ok / n AS accuracy,
  CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS precision,
  CASE WHEN ap = 0 THEN 0.0 ELSE tp / ap END AS recall,
  CASE WHEN pp + ap = 0 THEN 0.0 ELSE 2.0 * tp / (pp + ap) END AS f1
FROM c
"""

# pairs counted through ranks: every positive beats the negatives below its score, ties count half
ROC_AUC_SQL = """
WITH s AS (SELECT run_id, family, risk_score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg
           FROM holdout_scores GROUP BY run_id, family, risk_score),
b AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, family ORDER BY risk_score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT run_id, family, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM b GROUP BY run_id, family
"""

MODEL_LEADERBOARD_SQL = f"""
WITH p AS (SELECT run_id, family, any_value(params) AS params FROM holdout_scores GROUP BY run_id, family)
SELECT p.run_id, p.family, p.params, m.n_test, m.accuracy, m.precision, m.recall, m.f1, a.roc_auc
FROM p JOIN ({CLASSIFICATION_METRICS_SQL}) m USING (run_id, family) JOIN ({ROC_AUC_SQL}) a USING (run_id, family)
"""

SCORE_CALIBRATION_SQL = """
WITH s AS (SELECT *, rank() OVER g - 1 AS below, count(*) OVER (PARTITION BY run_id, family) AS n
           FROM holdout_scores WHERE NOT isnan(risk_score) WINDOW g AS (PARTITION BY run_id, family ORDER BY risk_score))
SELECT run_id, family, (1 + (10 * below) // n)::INT AS decile, count(*) AS n_scores, avg(risk_score) AS mean_score,
  avg(label) AS high_risk_rate
FROM s GROUP BY ALL
"""

SELECT_CHAMPION_SQL = f"""
WITH b AS ({MODEL_LEADERBOARD_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY roc_auc DESC,
                 CASE family WHEN 'logreg' THEN 0 WHEN 'rf' THEN 1 ELSE 2 END, family) AS rn
      FROM b WHERE roc_auc IS NOT NULL)
SELECT r.run_id, r.family, r.params, r.roc_auc,
  (SELECT max(o.roc_auc) FROM b o WHERE o.run_id = r.run_id AND o.family <> r.family) AS runner_up_auc
FROM r WHERE rn = 1
"""
