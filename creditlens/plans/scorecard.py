"""The scorecard: points per bin of each customer feature, from a logistic regression on Weight of Evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import customers as cust
from creditlens.operators import woe
from creditlens.operators.logistic import fit_penalized_logistic
from creditlens.plans.features import WOE_FEATURES
from creditlens.plans.training import KEY, LABEL, split_customers
from creditlens.sources.tables import read_table
from creditlens.workspace import output_path, stored

CARD_COLUMNS = ["feature", "bin", "n_event", "n_nonevent", "woe", "weight", "points", "intercept"]


def score_customers(rows: DataFrame, card: DataFrame) -> DataFrame:
    """``customer_id``, the points of each feature, ``log_odds`` and ``risk_score`` by a saved scorecard.

    A value without a bin has 0 points.
    """
    text = tuple(r[0] for r in card.where("NOT numeric").select("feature").distinct().collect())
    bins: dict[str, list[woe.Bin]] = {}
    for r in card.where("numeric").collect():
        bins.setdefault(r["feature"], []).append(woe.Bin(r["bin"], r["lower"], r["upper"], r["n_event"], r["n_nonevent"], r["points"]))
    points = card.select("feature", "value", F.col("points").alias("woe"))
    scored = woe.with_woe(rows.select(KEY, *WOE_FEATURES), woe.WoeBins(bins, points, text))
    log_odds = sum((F.col(c) for c in WOE_FEATURES), F.lit(card.first()["intercept"]))
    return scored.withColumn("log_odds", log_odds).withColumn("risk_score", 1 / (1 + F.exp(-F.col("log_odds"))))


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scorecard on the training customers, save it, and score every profiled customer with it.

    A customer's log-odds of being high-risk are the intercept plus the points of its bins.
    """
    features = cust.customer_feature_table(read_table(spark, data_dir, "txns").select(*cust.SOURCE_COLUMNS)).where(F.col(KEY).isNotNull())
    rows = stored(split_customers(spark, data_dir).join(features.select(KEY, *WOE_FEATURES), KEY, "left"), "scorecard-rows")
    train = rows.where("split = 'train'").select(*WOE_FEATURES, LABEL)
    fitted = woe.fit_woe(train, WOE_FEATURES, LABEL)
    *weights, intercept = fit_penalized_logistic(stored(woe.with_woe(train, fitted), "scorecard-woe"), WOE_FEATURES, LABEL, C=1.0, penalty="l2")
    weight = F.element_at(F.create_map(*(F.lit(x) for pair in zip(WOE_FEATURES, map(float, weights)) for x in pair)), F.col("feature"))
    numbers = spark.createDataFrame(woe.bin_rows(fitted.numeric), woe.WOE_SCHEMA).select(
        "*", F.lit(None).cast("string").alias("value"), F.lit(True).alias("numeric"))
    card = numbers.union(fitted.text.withColumn("numeric", F.lit(False))).withColumn("weight", weight).withColumn(
        "points", F.col("weight") * F.col("woe")).withColumn("intercept", F.lit(float(intercept)))
    path = output_path(spark, data_dir, "scorecard", "card")
    card = stored(card, "scorecard")
    card.write.mode("overwrite").parquet(path)
    score_customers(rows, spark.read.parquet(path)).write.mode("overwrite").parquet(output_path(spark, data_dir, "scorecard", "customers"))
    return card.select(*CARD_COLUMNS)
