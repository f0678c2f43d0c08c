"""The feature job: ledger to one cleaned, encoded, WoE-transformed and scaled row per customer.

Steps (all fitted values come from the rows being prepared):
  1. collapse the ledger to one row per customer with its kept row's
     calendar parts (``customer_feature_rows``) and the kept row's target;
  2. drop rows, then columns, whose missing share is not below the threshold;
  3. give every surviving column a role (keys, target and time are never
     features);
  4. median-impute numeric features and one-hot encode categorical ones
     (missing is its own category);
  5. with a target present, replace every resulting column by its Weight of
     Evidence;
  6. standardize every column with the population standard deviation.

Outputs written under the session's shared folder:
  features/quarantine   customers whose kept time text does not parse (kept, calendar parts NULL)
  features/pipeline     the fitted pipeline (replaced each run)
  features/matrix_csv   the model matrix as a headered CSV folder (replaced each run)
  features/labelled     the matrix joined to the proxy label, one row per profiled customer
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.times import parse_time
from creditlens.operators import customers as cust
from creditlens.operators import woe
from creditlens.operators.feature_pipeline import FeatureOptions, FeaturePipeline, pruned
from creditlens.plans import labels
from creditlens.sources.csv_sink import write_csv
from creditlens.sources.tables import ingested_before, read_table
from creditlens.workspace import output_path, run_path, stored

KEY = "customer_id"
TARGET = "target"
WOE_FEATURES = ["total_amount", "avg_amount", "transaction_count", "std_amount", "transaction_hour",
                "product_category"]


def _rows_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_feature_rows of the non-null customers, with the kept row's target."""
    table = cust.customer_feature_table(read_table(spark, data_dir, "txns").select(*cust.SOURCE_COLUMNS, TARGET))
    return table.where(F.col(KEY).isNotNull()).select(*cust.FEATURE_ROW_COLUMNS, TARGET)


def _fit_woe_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, woe.WoeBins]:
    rows = stored(_rows_with_target(spark, data_dir), "woe-rows")
    return rows, woe.fit_woe(rows, WOE_FEATURES, TARGET)


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE per bin of six customer features against the ledger target."""
    _, fitted = _fit_woe_rows(spark, data_dir)
    return woe.woe_table(spark, fitted)


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """One IV per customer feature, ranked."""
    return woe.information_value(woe_table(spark, data_dir))


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of the six features replaced by the WoE of its bin; the target dropped."""
    rows, fitted = _fit_woe_rows(spark, data_dir)
    encoded = woe.woe_encode(rows.select(KEY, *WOE_FEATURES, TARGET), fitted, TARGET)
    return encoded.select(KEY, *[F.col(c).cast("double").alias(c) for c in WOE_FEATURES])


@dataclass
class PreparedFeatures:
    matrix: DataFrame
    feature_names: list[str]
    quarantined: int


def pipeline_path(spark: SparkSession, data_dir: str, folder: str = "features") -> str:
    """Where the feature job saves its fitted pipeline."""
    return output_path(spark, data_dir, folder, "pipeline")


def run_prepare_features(spark: SparkSession, data_dir: str, options: FeatureOptions = FeatureOptions(), age_days: int = 0,
                         unknown_customer: bool = True, folder: str = "features") -> PreparedFeatures:
    """Run the feature job and write its outputs to ``folder``; returns the matrix read back.

    ``age_days`` leaves out the newest ledger rows, to fit as of that many days ago.  Rows without a customer make one
    row together unless ``unknown_customer`` is false.
    """
    # each customer's kept ledger row with its aggregates, written once: the ledger is scanned a single time
    txns = ingested_before(read_table(spark, data_dir, "txns"), age_days).select(*cust.SOURCE_COLUMNS, TARGET)
    customers = cust.customer_features(txns)
    kept = stored(customers if unknown_customer else customers.where(F.col(KEY).isNotNull()), "kept-rows")

    # kept rows whose time text is non-empty but does not parse: recorded, not dropped
    bad = kept.where(parse_time(F.col("transaction_datetime"))["parse_ok"] == F.lit(False))
    quarantine = run_path(spark, data_dir, folder, "quarantine")
    bad.select(KEY, "txn_id", "ingested_at", "transaction_datetime").write.parquet(quarantine)

    rows = stored(cust.feature_table_from_kept_rows(kept).select(*cust.FEATURE_ROW_COLUMNS, TARGET), "feature-rows")
    rows = pruned(rows, options, TARGET)
    pipeline = FeaturePipeline.fit(rows, options, TARGET)
    pipeline.save(spark, pipeline_path(spark, data_dir, folder))
    matrix = stored(pipeline.transform(rows.withColumn("label", F.col(TARGET).cast("int")), [KEY, "label"]), "feature-matrix")
    wide = matrix.select(KEY, "label", *[F.col("features")[i].alias(n) for i, n in enumerate(pipeline.names)])
    write_csv(wide, output_path(spark, data_dir, folder, "matrix_csv"), KEY)
    return PreparedFeatures(matrix, pipeline.names, spark.read.parquet(quarantine).count())


def apply_saved_features(spark: SparkSession, data_dir: str, age_days: int = 30) -> DataFrame:
    """Features of every customer today by the pipeline fitted ``age_days`` ago, saved and read back.

    Nothing is fitted again and no customer is dropped.  ``is_new`` marks customers whose first
    ledger row came after the fit.
    """
    folder = "features-applied"  # the current pipeline and matrix of the feature job stay
    run_prepare_features(spark, data_dir, age_days=age_days, unknown_customer=False, folder=folder)
    pipeline = FeaturePipeline.load(spark, pipeline_path(spark, data_dir, folder))
    txns = read_table(spark, data_dir, "txns").select(*cust.SOURCE_COLUMNS)
    last = ingested_before(txns, age_days).agg(F.max("ingested_at")).first()[0]
    rows = cust.customer_feature_table(txns).where(F.col(KEY).isNotNull())
    return pipeline.transform(rows.withColumn("is_new", F.col("ingested_at") > F.lit(str(last)).cast("timestamp_ntz")), [KEY, "is_new"])


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned, encoded, WoE-transformed and scaled model-input row per customer."""
    return run_prepare_features(spark, data_dir).matrix


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared features of every profiled customer with the proxy high-risk label beside them."""
    prepared = run_prepare_features(spark, data_dir).matrix
    labelled = labels.run_labelling(spark, data_dir).labelled.select(KEY, "is_high_risk")
    profiles = read_table(spark, data_dir, "customer_profiles").select(KEY)
    out = (
        profiles.join(prepared, KEY, "left")
        .join(labelled, KEY, "left")
        .select(
            KEY, "feature_names", "features", F.col("label").alias(TARGET),
            F.coalesce(F.col("is_high_risk"), F.lit(0)).cast("int").alias("is_high_risk"),
        )
    )
    path = run_path(spark, data_dir, "features", "labelled")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
