"""Each query with a DuckDB statement of its result returns the same rows, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from creditlens.plans import evaluation, labels, ledger, profiles, report

from .frames import assert_same_rows

CASES = [
    (ledger.parse_timestamp, ledger.PARSE_TIMESTAMP_SQL, None),
    (ledger.temporal_features, ledger.TEMPORAL_FEATURES_SQL, None),
    (ledger.snapshot_date, ledger.SNAPSHOT_DATE_SQL, None),
    (ledger.elapsed_days, ledger.ELAPSED_DAYS_SQL, ["customer_id"]),
    (ledger.customer_aggregates, ledger.CUSTOMER_AGGREGATES_SQL, ["customer_id"]),
    (ledger.first_row_per_customer, ledger.FIRST_ROW_PER_CUSTOMER_SQL, ["customer_id"]),
    (ledger.customer_features, ledger.CUSTOMER_FEATURES_SQL, ["customer_id"]),
    (ledger.customer_feature_rows, ledger.CUSTOMER_FEATURE_ROWS_SQL, ["customer_id"]),
    (ledger.clean_ledger, ledger.CLEAN_LEDGER_SQL, ["txn_id"]),
    (ledger.standard_scale, ledger.STANDARD_SCALE_SQL, ["customer_id"]),
    (ledger.minmax_scale_job, ledger.MINMAX_SCALE_SQL, ["customer_id"]),
    (ledger.scaler_statistics, ledger.SCALER_STATISTICS_SQL, ["column_name"]),
    (labels.rfm_metrics, labels.RFM_METRICS_SQL, ["customer_id"]),
    (labels.rfm_standardized, labels.RFM_STANDARDIZED_SQL, ["customer_id"]),
    (profiles.drop_sparse_rows, profiles.DROP_SPARSE_ROWS_SQL, ["customer_id"]),
    (profiles.drop_incomplete_rows, profiles.DROP_INCOMPLETE_ROWS_SQL, ["customer_id"]),
    (profiles.impute_mean, profiles.IMPUTE_MEAN_SQL, ["customer_id"]),
    (profiles.impute_median, profiles.IMPUTE_MEDIAN_SQL, ["customer_id"]),
    (profiles.impute_most_frequent, profiles.IMPUTE_MOST_FREQUENT_SQL, ["customer_id"]),
    (profiles.impute_and_scale, profiles.IMPUTE_AND_SCALE_SQL, ["customer_id"]),
    (profiles.label_encode, profiles.LABEL_ENCODE_SQL, ["customer_id"]),
    (evaluation.classification_metrics, evaluation.CLASSIFICATION_METRICS_SQL, ["run_id", "family"]),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL, ["run_id", "family"]),
    (evaluation.select_champion, evaluation.SELECT_CHAMPION_SQL, ["run_id"]),
    (evaluation.score_calibration, evaluation.SCORE_CALIBRATION_SQL, ["run_id", "family", "decile"]),
    (report.profile_numeric, report.PROFILE_NUMERIC_SQL, ["column_name"]),
    (report.profile_categorical, report.PROFILE_CATEGORICAL_SQL, ["column_name"]),
    (report.histogram, report.HISTOGRAM_SQL, ["column_name", "bin"]),
    (report.correlation_matrix, report.CORRELATION_MATRIX_SQL, ["column_a", "column_b"]),
    (report.missing_report, report.MISSING_REPORT_SQL, ["column_name"]),
    (report.box_stats, report.BOX_STATS_SQL, ["column_name"]),
    (report.outlier_rows, report.OUTLIER_ROWS_SQL, ["column_name", "txn_id", "ingested_at"]),
    (report.preview, report.PREVIEW_SQL, ["ordinal"]),
    (report.top_values, report.TOP_VALUES_SQL, ["column_name", "rank"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql, key):
    assert_same_rows(query(spark, sf001), sql, sf001, key)


ODD_CASES = [c for c in CASES if c[0] not in (report.preview,)]


@pytest.mark.parametrize("query,sql,key", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, query, sql, key):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir, key)
