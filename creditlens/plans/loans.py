"""Loan jobs: outcomes, expected loss, a model of default, and a check of the proxy label against real defaults."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import loans as L
from creditlens.operators import metrics as M
from creditlens.operators import training as T
from creditlens.operators.as_of import point_in_time_features
from creditlens.operators.customers import SCORING_FEATURES
from creditlens.operators.ranks import running_totals
from creditlens.plans import labels
from creditlens.plans.evaluation import leaderboard
from creditlens.plans.training import search_models
from creditlens.sources.tables import read_table
from creditlens.workspace import output_path, run_path, stored

TEST_PART = 5  # one loan in so many, the latest ones, tests the models


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.loan_outcomes(*(read_table(spark, data_dir, name) for name in ("loans", "instalments", "repayments")))


def loan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan with its day of default, whether that fell within a year, the balance then and what was recovered."""
    return _outcomes(spark, data_dir).drop("balance")


def expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loss of the running loans in each customer segment."""
    return L.expected_loss(_outcomes(spark, data_dir), read_table(spark, data_dir, "customer_profiles"))


def proxy_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rates of customers with and without the proxy label, over loans granted after the ledger the label saw."""
    labelled = labels.run_labelling(spark, data_dir).labelled
    seen_until = read_table(spark, data_dir, "txns").agg(F.max("ingested_at").cast("string")).first()[0]
    return L.default_rates(labelled, _outcomes(spark, data_dir), "is_high_risk", F.lit(seen_until).cast("timestamp_ntz"))


def default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of default of the latest loans, by a model that learnt from earlier ones.

    Features are what the ledger said of the borrower at the grant.  The latest fifth of the loans tests the best model of
    each family; their metrics are logged, and the better model is saved with its preprocessing.
    """
    judged = _outcomes(spark, data_dir).where("is_default IS NOT NULL").select("loan_id", "customer_id", "granted_at", "is_default")
    known = point_in_time_features(read_table(spark, data_dir, "txns"), judged, "granted_at")
    rows = stored(known.select("loan_id", "customer_id", "granted_at", "is_default", *SCORING_FEATURES), "loan-rows")
    n = rows.count()
    place = running_totals(rows.withColumn("_one", F.lit(1)), [], ["granted_at", "loan_id"], "_one", "_place").drop("_one")
    n_train = n - math.ceil(n / TEST_PART)
    ranked = stored(place, "loans-in-order")
    train, test = ranked.where(F.col("_place") < n_train).drop("_place"), ranked.where(F.col("_place") >= n_train).drop("_place")
    classes = {r[0] for r in train.select("is_default").distinct().collect()}
    if classes != {0, 1}:
        raise ValueError(f"the earlier loans need both outcomes to learn from, not only {sorted(classes)}")
    folds = T.stratified_split(train, "is_default", "loan_id", test_fraction=0)
    best = search_models(spark, data_dir, folds, "is_default", "default_model").best

    keep = ["loan_id", "customer_id", "granted_at", "is_default"]
    scored = {family: stored(T.score(model, test, keep), f"default-scores-{family}") for family, (_, model, _) in best.items()}
    logged = [s.select(F.lit(family).alias("family"), F.lit(best[family][0].params_json).alias("params"), F.col("is_default").alias("label"), "risk_score", "predicted")
              for family, s in scored.items()]
    board_path = run_path(spark, data_dir, "default_model", "metrics")
    leaderboard(logged[0].unionByName(logged[1]), ["family"]).write.parquet(board_path)
    champion = M.champion_family({r["family"]: r["roc_auc"] for r in spark.read.parquet(board_path).collect()})
    best[champion][1].write().overwrite().save(output_path(spark, data_dir, "models", "default"))
    return scored[champion]


# ---------------------------------------------------------------- reference SQL (DuckDB)
# every loan on every calendar day, which needs no running sums
_LOAN_STATE = """
WITH paid AS (SELECT DISTINCT * FROM repayments), last AS (SELECT max(paid_at)::DATE AS last_day FROM repayments),
p AS (SELECT loan_id, paid_at::DATE AS d, sum(amount)::BIGINT AS amount FROM paid GROUP BY ALL),
days AS (SELECT loan_id, unnest(generate_series(granted_at::DATE, last_day, INTERVAL 1 DAY))::DATE AS d FROM loans, last),
late AS (SELECT loan_id, d FROM days
         WHERE coalesce((SELECT sum(amount) FROM instalments i WHERE i.loan_id = days.loan_id AND i.due_at::DATE + 90 < days.d), 0)
             > coalesce((SELECT sum(amount) FROM p WHERE p.loan_id = days.loan_id AND p.d < days.d), 0)),
f AS (SELECT loan_id, min(d) AS defaulted_on FROM late GROUP BY loan_id),
o AS (SELECT l.loan_id, l.customer_id, l.granted_at, f.defaulted_on,
        CASE WHEN last_day >= l.granted_at::DATE + 365 THEN coalesce(f.defaulted_on <= l.granted_at::DATE + 365, false)::INT END AS is_default,
        coalesce((SELECT sum(amount) FROM instalments i WHERE i.loan_id = l.loan_id), 0)::BIGINT AS owed,
        coalesce((SELECT sum(amount) FROM p WHERE p.loan_id = l.loan_id AND p.d < f.defaulted_on), 0)::BIGINT AS before,
        coalesce((SELECT sum(amount) FROM p WHERE p.loan_id = l.loan_id), 0)::BIGINT AS paid
      FROM loans l CROSS JOIN last LEFT JOIN f USING (loan_id))
"""

LOAN_OUTCOMES_SQL = _LOAN_STATE + """
SELECT loan_id, customer_id, granted_at, defaulted_on, is_default,
  CASE WHEN defaulted_on IS NOT NULL THEN owed - before END AS balance_at_default,
  CASE WHEN defaulted_on IS NOT NULL THEN paid - before END AS recovered
FROM o
"""

EXPECTED_LOSS_SQL = _LOAN_STATE + """,
s AS (SELECT o.*, nullif(lower(trim(c.segment)), '') AS segment FROM o LEFT JOIN customer_profiles c USING (customer_id)),
r AS (SELECT segment, avg(is_default) AS default_rate,
        1 - sum(paid - before) FILTER (WHERE is_default = 1) / sum(owed - before) FILTER (WHERE is_default = 1) AS loss,
        count(*) FILTER (WHERE defaulted_on IS NULL AND owed > paid) AS n_running,
        coalesce(sum(owed - paid) FILTER (WHERE defaulted_on IS NULL AND owed > paid), 0)::BIGINT AS exposure
      FROM s GROUP BY segment)
SELECT segment, default_rate, CASE WHEN loss < 0 THEN 0 WHEN loss > 1 THEN 1 ELSE loss END AS loss_given_default, n_running, exposure,
  default_rate * loss_given_default * exposure AS expected_loss
FROM r
"""
