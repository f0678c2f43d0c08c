"""The training job: split labelled customers, tune both families, evaluate, log and save the champion.

Training rows are the proxy-labelled profiled customers with the eight
scoring features of their ledger (all NULL for a customer without ledger
rows).  The rows with their split and fold are written once and every fit
reads that table.

Outputs written under the session's shared folder:
  training/rows           customers with label, features, split and fold
  training/best/<family>  the refitted best model of each family
  training/test_scores    per-customer test scores of every run (appended)
  training/leaderboard    one row per run and family (appended, runs replaced)
  models/champion         the champion with its preprocessing
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import customers as cust
from creditlens.operators import metrics as M
from creditlens.operators import training as T
from creditlens.plans import labels
from creditlens.plans.evaluation import append_to_history, leaderboard
from creditlens.sources.tables import read_table
from creditlens.workspace import run_path, output_path, path_exists

KEY = "customer_id"
LABEL = "is_high_risk"
FEATURES = list(cust.SCORING_FEATURES)


def split_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profiled customer with its proxy label, split and fold."""
    labelled = labels.run_labelling(spark, data_dir).labelled.select(KEY, F.col(LABEL).cast("int").alias(LABEL))
    return T.stratified_split(labelled, LABEL, KEY)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled customers with features, split and fold, written once and read back."""
    split = split_customers(spark, data_dir).join(cust.scoring_rows(read_table(spark, data_dir, "txns")), KEY, "left")
    path = run_path(spark, data_dir, "training", "rows")
    split.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the labelled customers keeping class shares."""
    return split_customers(spark, data_dir).select(KEY, F.col(LABEL).alias("label"), "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three class-balanced folds of the training customers."""
    rows = split_customers(spark, data_dir).where(F.col("split") == "train")
    return rows.select(KEY, F.col(LABEL).alias("label"), "fold")


def _fit_and_score_test(spark: SparkSession, data_dir: str, cand: T.Candidate) -> DataFrame:
    rows = training_rows(spark, data_dir)
    model = cand.pipeline(FEATURES, LABEL).fit(rows.where(F.col("split") == "train"))
    test = rows.where(F.col("split") == "test")
    return T.score(model, test, [KEY, F.col(LABEL).alias("label")])


def logistic_regression(spark: SparkSession, data_dir: str, C: float = 1.0, penalty: str = "l2") -> DataFrame:
    """Penalised logistic regression fitted on the training customers, scoring the test customers."""
    return _fit_and_score_test(spark, data_dir, T.Candidate("logreg", {"C": C, "penalty": penalty}))


def random_forest(spark: SparkSession, data_dir: str, trees: int = 100, depth: int | None = None) -> DataFrame:
    """Seeded random forest fitted on the training customers, scoring the test customers."""
    return _fit_and_score_test(spark, data_dir, T.Candidate("rf", {"trees": trees, "depth": depth}))


@dataclass
class SearchResult:
    ranking: DataFrame
    best: dict[str, tuple[T.Candidate, PipelineModel, float]]


def search_models(spark: SparkSession, data_dir: str, train: DataFrame, label: str = LABEL, job: str = "training") -> SearchResult:
    """Ranks all candidates over the folds of ``train`` and refits the best of each family on all its rows."""
    train = train.persist()
    ranking = T.grid_search(train, FEATURES, label)
    path = run_path(spark, data_dir, job, "grid")
    ranking.write.mode("overwrite").parquet(path)
    ranking = spark.read.parquet(path)
    cands = {(c.family, c.params_json): c for c in T.default_candidates()}

    def refitted(r):
        cand = cands[(r["family"], r["params"])]
        model = cand.pipeline(FEATURES, label).fit(train)
        model.write().overwrite().save(run_path(spark, data_dir, job, "best", r["family"]))
        return cand, model, r["mean_cv_auc"]

    winners = ranking.where("is_best").orderBy("family").collect()
    with ThreadPoolExecutor(max_workers=2) as pool:
        best = dict(zip((r["family"] for r in winners), pool.map(refitted, winners)))
    train.unpersist()
    return SearchResult(ranking, best)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate of both families ranked by mean 3-fold cross-validated AUC; bests refitted."""
    return search_models(spark, data_dir, training_rows(spark, data_dir).where("split = 'train'")).ranking


def _next_run_id(spark: SparkSession, history_path: str) -> int:
    if not path_exists(spark, history_path):
        return 1
    top = spark.read.parquet(history_path).agg(F.max("run_id")).first()[0]
    return int(top or 0) + 1


def champion_path(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, data_dir, "models", "champion")


@dataclass
class TrainingRun:
    """The run's leaderboard, its fitted champion, and the customers held out for testing."""

    board: DataFrame
    champion: PipelineModel
    test: DataFrame


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, tune, evaluate on the test split, log a leaderboard run and save the champion."""
    return run_training(spark, data_dir).board


def run_training(spark: SparkSession, data_dir: str) -> TrainingRun:
    """The whole training job."""
    rows = training_rows(spark, data_dir)
    search = search_models(spark, data_dir, rows.where("split = 'train'"))
    test = rows.where(F.col("split") == "test")
    history = output_path(spark, data_dir, "training", "leaderboard")
    run_id = _next_run_id(spark, history)
    scored_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    scores = None
    for fam, (cand, model, _) in search.best.items():
        s = T.score(model, test, [KEY, F.col(LABEL).alias("label")]).select(
            F.lit(run_id).cast("long").alias("run_id"), F.lit(fam).alias("family"),
            F.lit(cand.params_json).alias("params"), KEY, "label", "predicted", "risk_score",
            F.lit(scored_at).cast("timestamp_ntz").alias("scored_at"),
        )
        scores = s if scores is None else scores.unionByName(s)
    spath = output_path(spark, data_dir, "training", "test_scores")
    scores.write.mode("append").partitionBy("run_id").parquet(spath)
    logged = spark.read.parquet(spath).where(F.col("run_id") == run_id)

    board = leaderboard(logged, ["run_id", "family"])
    append_to_history(spark, board, history)
    board = spark.read.parquet(history).where(F.col("run_id") == run_id).collect()
    by_fam = {r["family"]: r for r in board}
    champ = M.champion_family({f: r["roc_auc"] for f, r in by_fam.items()})
    search.best[champ][1].write().overwrite().save(champion_path(spark, data_dir))

    out = []
    for fam, (cand, _, cv) in search.best.items():
        r = by_fam[fam]
        out.append((fam, cand.params_json, cv, r["n_test"], r["accuracy"], r["precision"], r["recall"], r["f1"],
                    r["roc_auc"], fam == champ))
    board = spark.createDataFrame(
        out,
        "family string, params string, mean_cv_auc double, n_test bigint, accuracy double, precision double, "
        "recall double, f1 double, roc_auc double, is_champion boolean",
    )
    return TrainingRun(board, search.best[champ][1], test)


def champion_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved champion for ``data_dir``; trains it first when none was saved yet."""
    path = champion_path(spark, data_dir)
    if not path_exists(spark, path + "/metadata"):
        train_models(spark, data_dir)
    return PipelineModel.load(path)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the champion as fitted, and of its saved copy reloaded in a fresh session, on the test customers."""
    run = run_training(spark, data_dir)
    model, test = run.champion, run.test
    path = output_path(spark, data_dir, "models", "roundtrip")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.read().session(spark.newSession()).load(path)
    # features are bound by name: hand the reloaded model the columns in another order
    shuffled = test.select(KEY, *reversed(FEATURES))
    before = T.score(model, test, [KEY])
    after = T.score(reloaded, shuffled, [KEY]).select(
        KEY, F.col("risk_score").alias("risk_score_reloaded"), F.col("predicted").alias("predicted_reloaded")
    )
    return before.join(after, KEY).select(KEY, "risk_score", "predicted", "risk_score_reloaded",
                                          "predicted_reloaded")
