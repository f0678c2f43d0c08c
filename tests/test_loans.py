"""Loan outcomes on loans made up for the tests, and the loan jobs against SQL and their own laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlens.operators import loans as L
from creditlens.plans import loans
from tests.frames import assert_same_rows

GRANT = dt.datetime(2024, 1, 1, 15)
DUE = dt.datetime(2024, 2, 1)


def after(days: int, hour: int = 9) -> dt.datetime:
    return DUE + dt.timedelta(days=days, hours=hour)


@pytest.fixture(scope="module")
def outcomes(spark):
    granted = [(i, 10 * i, GRANT) for i in range(1, 8)] + [(8, 80, dt.datetime(2025, 6, 1))]
    owed = [(i, 1, DUE, 100) for i in range(1, 7)] + [(6, 2, dt.datetime(2025, 3, 1), 50), (8, 1, dt.datetime(2025, 7, 1), 100), (99, 1, DUE, 1)]
    paid = [
        (1, 1, after(90), 100),  # 90 days late
        (2, 2, after(91), 100),  # a day later
        (3, 3, after(5), 50), (3, 3, after(5), 50),  # a copy of half the sum
        (4, 4, after(5), 100), (5, 4, after(6), -100), (6, 4, after(300), 30),  # bounced
        (7, 5, after(-20), 120),
        (8, 6, after(5), 100),  # its second instalment is never paid
        (9, None, after(1), 7), (10, 98, dt.datetime(2025, 12, 31), 7),
    ]
    found = L.loan_outcomes(
        spark.createDataFrame(granted, "loan_id long, customer_id long, granted_at timestamp_ntz"),
        spark.createDataFrame(owed, "loan_id long, instalment_no int, due_at timestamp_ntz, amount long"),
        spark.createDataFrame(paid, "payment_id long, loan_id long, paid_at timestamp_ntz, amount long"))
    return found.persist()


def test_outcomes_of_small_loans(outcomes):
    late = (DUE + dt.timedelta(days=91)).date()
    got = {r["loan_id"]: tuple(r)[3:] for r in outcomes.collect()}
    assert got == {
        1: (None, 0, None, None, 0), 2: (late, 1, 100, 100, 0), 3: (late, 1, 50, 0, 50), 4: (late, 1, 100, 30, 70), 5: (None, 0, None, None, -20),
        6: (dt.date(2025, 5, 31), 0, 50, 0, 50), 7: (None, 0, None, None, 0), 8: (dt.date(2025, 9, 30), None, 100, 0, 100),
    }


def test_default_rates_keep_both_labels(spark, outcomes):
    labelled = spark.createDataFrame([(10 * i, 1) for i in range(1, 5)] + [(500, 1)], "customer_id long, high int")
    rates = L.default_rates(labelled, outcomes, "high", F.lit("2023-12-31").cast("timestamp_ntz"))
    assert sorted(tuple(r) for r in rates.collect()) == [(0, 0, 0, 0, None), (1, 5, 4, 3, 0.75)]
    none = L.default_rates(labelled, outcomes, "high", F.lit("2024-01-01 15:00:00").cast("timestamp_ntz"))
    assert sorted(tuple(r) for r in none.collect()) == [(0, 0, 0, 0, None), (1, 5, 0, 0, None)]


def test_no_payments_at_all(spark, outcomes):
    empty = spark.createDataFrame([], "payment_id long, loan_id long, paid_at timestamp_ntz, amount long")
    due = spark.createDataFrame([(1, 1, DUE, 100)], "loan_id long, instalment_no int, due_at timestamp_ntz, amount long")
    [row] = L.loan_outcomes(outcomes.select("loan_id", "customer_id", "granted_at").where("loan_id = 1"), due, empty).collect()
    assert tuple(row)[3:] == (None, None, None, None, 100)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql,key", [(loans.loan_outcomes, loans.LOAN_OUTCOMES_SQL, "loan_id"), (loans.expected_loss, loans.EXPECTED_LOSS_SQL, "segment")],
                         ids=["outcomes", "expected loss"])
def test_jobs_equal_sql(spark, request, folder, job, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir, [key])


def test_default_model_is_tested_on_the_latest_loans(spark, sf001):
    scored = loans.default_model(spark, sf001).collect()
    judged = sorted((r["granted_at"], r["loan_id"]) for r in loans.loan_outcomes(spark, sf001).where("is_default IS NOT NULL").collect())
    assert sorted((r["granted_at"], r["loan_id"]) for r in scored) == judged[-(-(-len(judged) // 5)):]
    assert all(0 <= r["risk_score"] <= 1 and r["predicted"] == (r["risk_score"] > 0.5) for r in scored)
