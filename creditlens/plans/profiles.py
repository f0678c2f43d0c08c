"""Customer-profile jobs: pruning, imputation, encoding and the numeric model-matrix part."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.nulls import nan_to_null
from creditlens.operators import cleaning, encode, impute
from creditlens.operators.neighbours import impute_nearest
from creditlens.operators.scale import standardize
from creditlens.sources.tables import read_table
from creditlens.workspace import run_path, stored

NUMERIC = ["kyc_level", "monthly_income", "age"]
CATEGORICAL = ["segment", "region"]
KEY = "customer_id"


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_profiles")


def drop_sparse_rows(spark: SparkSession, data_dir: str, threshold: float = 0.25) -> DataFrame:
    """Profiles whose share of missing columns is strictly below the threshold."""
    return cleaning.drop_sparse_rows(_profiles(spark, data_dir), threshold)


def drop_sparse_columns(spark: SparkSession, data_dir: str, threshold: float = 0.25) -> DataFrame:
    """Which profile columns survive the threshold over the kept rows; writes the cleaned table."""
    profiles = _profiles(spark, data_dir)
    kept_rows = cleaning.drop_sparse_rows(profiles, threshold, share_col=None)
    report = cleaning.sparse_column_report(kept_rows, threshold)
    rpath = run_path(spark, data_dir, "cleaning", "sparse_columns")
    report.write.mode("overwrite").parquet(rpath)
    report = spark.read.parquet(rpath)
    kept_cols = [r["column_name"] for r in report.where("kept").orderBy("position").collect()]
    kept_rows.select(*kept_cols).write.mode("overwrite").parquet(
        run_path(spark, data_dir, "cleaning", "profiles_cleaned")
    )
    return report.select("column_name", "null_share", "kept")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with a value in every column."""
    return cleaning.drop_incomplete_rows(_profiles(spark, data_dir))


def _impute(spark: SparkSession, data_dir: str, strategy: str, relative_error: float = 0.0) -> DataFrame:
    return impute.impute(_profiles(spark, data_dir), NUMERIC, strategy, keep=[KEY], relative_error=relative_error)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric profile columns with NULLs filled by the column mean."""
    return _impute(spark, data_dir, "mean")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric profile columns with NULLs filled by the exact median (the default)."""
    return _impute(spark, data_dir, "median")


def impute_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric profile columns with NULLs filled by the most frequent value."""
    return _impute(spark, data_dir, "most_frequent")


def approx_impute_median(spark: SparkSession, data_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Median imputation with a bounded-memory approximate median, for very large tables."""
    return _impute(spark, data_dir, "median", relative_error)


def impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each NULL replaced by the column's mean over the five nearest customers that have it."""
    return impute_nearest(_profiles(spark, data_dir), KEY, NUMERIC, "monthly_income")


def impute_knn_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``impute_knn``, with neighbours of the same segment and region; case and outer white space do not count."""
    same = tuple(F.regexp_replace(F.lower(c), r"^\s+|\s+$", "") for c in CATEGORICAL)
    return impute_nearest(_profiles(spark, data_dir), KEY, NUMERIC, "monthly_income", same)


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-imputed numeric profile columns, then standardized (population std)."""
    filled = stored(_impute(spark, data_dir, "median"), "imputed-profiles")
    cols = [c for c in NUMERIC if c in filled.columns]
    return standardize(filled, cols)


def _fitted(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    profiles = _profiles(spark, data_dir)
    return profiles, encode.fit_dictionary(profiles, CATEGORICAL)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment and region as 0/1 arrays over their sorted categories, missing last."""
    profiles, categories = _fitted(spark, data_dir)
    names = {c: f"{c}_onehot" for c in CATEGORICAL}
    return encode.one_hot(profiles, categories, names).select(KEY, *names.values())


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment and region as integer codes in text order ('nan' for missing)."""
    profiles, categories = _fitted(spark, data_dir)
    names = {c: f"{c}_code" for c in CATEGORICAL}
    return encode.label_codes(profiles, categories, names).select(KEY, *names.values())


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted dictionaries of both encoders; also saved for scoring."""
    _, categories = _fitted(spark, data_dir)
    path = run_path(spark, data_dir, "fitted", "category_codes")
    categories.write.parquet(path)
    return spark.read.parquet(path)


def column_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, median-imputed numerics, one-hot categoricals, then the remaining columns."""
    profiles, categories = _fitted(spark, data_dir)
    fills = impute.fill_values(profiles, NUMERIC, "median")
    rest = [c for c in profiles.columns if c not in NUMERIC + CATEGORICAL + [KEY]]
    names = {c: f"{c}_onehot" for c in CATEGORICAL}
    return encode.one_hot(profiles, categories, names).select(
        KEY,
        *[F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(fills[c])).alias(c) for c in NUMERIC if fills[c] is not None],
        *names.values(), *rest,
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# missing flags of the eight profile columns (NaN income counts as missing)
_PROFILE_NULLS = """(CASE WHEN registered_at IS NULL THEN 1 ELSE 0 END + CASE WHEN segment IS NULL THEN 1 ELSE 0 END
  + CASE WHEN region IS NULL THEN 1 ELSE 0 END + CASE WHEN kyc_level IS NULL THEN 1 ELSE 0 END
  + CASE WHEN monthly_income IS NULL OR isnan(monthly_income) THEN 1 ELSE 0 END
  + CASE WHEN age IS NULL THEN 1 ELSE 0 END + CASE WHEN phone_verified IS NULL THEN 1 ELSE 0 END
  + CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)"""

DROP_SPARSE_ROWS_SQL = f"""
SELECT *, {_PROFILE_NULLS} / 8.0 AS missing_share FROM customer_profiles WHERE {_PROFILE_NULLS} / 8.0 < 0.25
"""

DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT * FROM customer_profiles WHERE {_PROFILE_NULLS} = 0
"""

_NUMERIC_PROFILE = """SELECT customer_id, kyc_level::DOUBLE AS kyc_level,
  CASE WHEN isnan(monthly_income) THEN NULL ELSE monthly_income END AS monthly_income, age::DOUBLE AS age
FROM customer_profiles"""

IMPUTE_MEAN_SQL = f"""
WITH p AS ({_NUMERIC_PROFILE}), f AS (SELECT avg(kyc_level) k, avg(monthly_income) i, avg(age) a FROM p)
SELECT customer_id, coalesce(kyc_level, k) AS kyc_level, coalesce(monthly_income, i) AS monthly_income,
  coalesce(age, a) AS age
FROM p, f
"""

IMPUTE_MEDIAN_SQL = f"""
WITH p AS ({_NUMERIC_PROFILE}),
f AS (SELECT quantile_cont(kyc_level, 0.5) k, quantile_cont(monthly_income, 0.5) i, quantile_cont(age, 0.5) a FROM p)
SELECT customer_id, coalesce(kyc_level, k) AS kyc_level, coalesce(monthly_income, i) AS monthly_income,
  coalesce(age, a) AS age
FROM p, f
"""

IMPUTE_MOST_FREQUENT_SQL = f"""
WITH p AS ({_NUMERIC_PROFILE}),
f AS (SELECT
  (SELECT kyc_level FROM p WHERE kyc_level IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) k,
  (SELECT monthly_income FROM p WHERE monthly_income IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) i,
  (SELECT age FROM p WHERE age IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) a)
SELECT customer_id, coalesce(kyc_level, k) AS kyc_level, coalesce(monthly_income, i) AS monthly_income,
  coalesce(age, a) AS age
FROM p, f
"""

IMPUTE_AND_SCALE_SQL = f"""
WITH m AS ({IMPUTE_MEDIAN_SQL}),
s AS (SELECT avg(kyc_level) mk, stddev_pop(kyc_level) sk, avg(monthly_income) mi, stddev_pop(monthly_income) si,
             avg(age) ma, stddev_pop(age) sa FROM m)
SELECT customer_id,
  CASE WHEN sk = 0 THEN 0.0 ELSE (kyc_level - mk) / sk END AS kyc_level,
  CASE WHEN si = 0 THEN 0.0 ELSE (monthly_income - mi) / si END AS monthly_income,
  CASE WHEN sa = 0 THEN 0.0 ELSE (age - ma) / sa END AS age
FROM m, s
"""

# codes in code-point order of the text, NULL read as 'nan'
LABEL_ENCODE_SQL = """
WITH s AS (SELECT DISTINCT coalesce(segment, 'nan') AS v FROM customer_profiles),
r AS (SELECT DISTINCT coalesce(region, 'nan') AS v FROM customer_profiles),
sc AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::INT AS code FROM s),
rc AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::INT AS code FROM r)
SELECT p.customer_id, sc.code AS segment_code, rc.code AS region_code
FROM customer_profiles p JOIN sc ON coalesce(p.segment, 'nan') = sc.v JOIN rc ON coalesce(p.region, 'nan') = rc.v
"""
