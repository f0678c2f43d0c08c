"""The cleaned ledger and its quarantine, on odd rows and without repeated work."""

from __future__ import annotations

import datetime as dt
import math

from creditlens.operators import customers as cust

SCHEMA = ("txn_id long, customer_id long, transaction_amount double, value double, product_category string, "
          "transaction_datetime string, ingested_at timestamp_ntz")
DAY = dt.datetime(2024, 5, 1)

#: Deliveries made up for the test.
ROWS = [
    (1, None, math.nan, 5.0, " \tAirTime ", "2024-03-01T10:00:00+03:00", DAY),
    (1, None, 7.0, 5.0, "later", "never", DAY + dt.timedelta(days=1)),  # sent again
    (2, 8, -3.5, math.nan, "  ", "", DAY),
    (2, 8, -3.5, math.nan, "  ", "", DAY),  # a copy
    (3, 8, None, None, None, None, DAY),
    (4, 9, math.nan, 1.0, " TV ", "2024-02-30", DAY),
]


def test_clean_and_quarantined_rows(spark):
    clean, bad = cust.cleaned(cust.first_deliveries(spark.createDataFrame(ROWS, SCHEMA)))
    assert clean.columns == [*(c.split()[0] for c in SCHEMA.replace("transaction_datetime", "event_time").split(", ")), "n_deliveries"]
    assert [tuple(r) for r in clean.orderBy("txn_id").collect()] == [
        (1, None, None, 5.0, "airtime", dt.datetime(2024, 3, 1, 7), DAY, 2), (2, 8, -3.5, None, None, None, DAY, 2), (3, 8, None, None, None, None, DAY, 1)]
    (row,) = bad.collect()
    assert math.isnan(row["transaction_amount"]) and tuple(row)[3:] == (1.0, " TV ", "2024-02-30", DAY, 1)


def test_no_rows(spark):
    clean, bad = cust.cleaned(cust.first_deliveries(spark.createDataFrame([], SCHEMA)))
    assert clean.count() == bad.count() == 0


def test_texts_are_read_once_for_all_uses(spark):
    for table in cust.cleaned(cust.first_deliveries(spark.createDataFrame(ROWS, SCHEMA))):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "FileScan" in plan and not any(work in plan for work in ("substring", "regexp_replace", "Aggregate"))
