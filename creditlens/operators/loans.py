"""Which loans defaulted, what was owed then, and what came back.

Instalments and payments of a loan form one timeline with a row for each loan and day, so payments that come many times a
day are summed before they are sorted.  The window over a loan is as long as its days, whatever the number of payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def loan_outcomes(loans: DataFrame, instalments: DataFrame, repayments: DataFrame, days_late: int = 90, horizon: int = 365) -> DataFrame:
    """One row per loan: when it defaulted, whether within ``horizon`` days of its grant, and the sums then.

    A loan is delinquent on a day if the instalments due more than ``days_late`` days before exceed the payments made
    before that day; it defaults on the first such day up to the day of the latest payment of all loans.  Copies of a
    payment count once.  Negative payments take money back.  ``is_default`` is NULL while the horizon has not
    passed; ``balance`` is what is still owed in the end.  Rows without a known loan are ignored.
    """
    paid = repayments.select("payment_id", "loan_id", "paid_at", "amount").distinct()
    last_day = F.lit(repayments.agg(F.max(F.to_date("paid_at"))).first()[0]).cast("date")
    # amounts count from the day after the payment, and from the first day on which an instalment is too late
    events = instalments.select("loan_id", F.date_add(F.to_date("due_at"), days_late + 1).alias("day"), F.col("amount").alias("due"), F.lit(0).alias("paid")).unionByName(
        paid.select("loan_id", F.date_add(F.to_date("paid_at"), 1).alias("day"), F.lit(0).alias("due"), F.col("amount").alias("paid")))
    days = events.where(F.col("loan_id").isNotNull()).groupBy("loan_id", "day").agg(F.sum("due").alias("due"), F.sum("paid").alias("paid"))
    so_far = Window.partitionBy("loan_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.withColumn("overdue", F.sum("due").over(so_far)).withColumn("paid_before", F.sum("paid").over(so_far))
    late_day = F.when((F.col("overdue") > F.col("paid_before")) & (F.col("day") <= last_day), F.col("day"))
    sums = running.groupBy("loan_id").agg(
        F.min(late_day).alias("defaulted_on"), F.min_by("paid_before", late_day).alias("paid_before"), F.sum("due").alias("owed"), F.sum("paid").alias("paid"))
    ends = F.date_add(F.to_date("granted_at"), horizon)
    defaulted = F.col("defaulted_on").isNotNull()
    return loans.join(sums, "loan_id", "left").select(
        "loan_id", "customer_id", "granted_at", "defaulted_on",
        F.when(last_day >= ends, F.coalesce(F.col("defaulted_on") <= ends, F.lit(False)).cast("int")).alias("is_default"),
        F.when(defaulted, F.col("owed") - F.col("paid_before")).alias("balance_at_default"),
        F.when(defaulted, F.col("paid") - F.col("paid_before")).alias("recovered"),
        F.coalesce(F.col("owed") - F.col("paid"), F.lit(0)).alias("balance"))


def expected_loss(outcomes: DataFrame, segments: DataFrame) -> DataFrame:
    """Default rate, loss given default and exposure of each customer segment with a loan, and their product.

    ``segments`` has one row per customer; upper case and surrounding white space do not matter.  Customers without a
    segment share the NULL row.  Rates over no loans are NULL.
    """
    name = F.lower(F.regexp_replace("segment", r"^\s+|\s+$", ""))
    named = segments.select("customer_id", F.when(name != "", name).alias("segment"))
    failed, running = F.col("is_default") == 1, F.col("defaulted_on").isNull() & (F.col("balance") > 0)
    recovered = F.try_divide(F.sum(F.when(failed, F.col("recovered"))), F.sum(F.when(failed, F.col("balance_at_default"))))
    found = outcomes.join(named, "customer_id", "left").groupBy("segment").agg(
        F.avg("is_default").alias("default_rate"), (1 - recovered).alias("_loss"),
        F.count_if(running).alias("n_running"), F.coalesce(F.sum(F.when(running, F.col("balance"))), F.lit(0)).alias("exposure"))
    # greatest and least skip NULLs, so an unknown loss is kept apart
    loss = F.when(F.col("_loss").isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("_loss"))))
    return found.select("segment", "default_rate", loss.alias("loss_given_default"), "n_running", "exposure",
                        (F.col("default_rate") * loss * F.col("exposure")).alias("expected_loss"))


def default_rates(labelled: DataFrame, outcomes: DataFrame, label: str, since) -> DataFrame:
    """Customers, loans and defaults for each value 0 and 1 of ``label``, over loans granted after ``since``.

    ``labelled`` has one row per customer.  Loans that cannot be judged yet, and those of other customers, are left out.
    """
    later = outcomes.where((F.col("granted_at") > F.lit(since)) & F.col("is_default").isNotNull()).groupBy("customer_id").agg(
        F.count("*").alias("n_loans"), F.sum("is_default").alias("n_defaults"))
    found = labelled.select("customer_id", label).join(later, "customer_id", "left").groupBy(label).agg(
        F.count("*").alias("n_customers"), F.sum("n_loans").alias("n_loans"), F.sum("n_defaults").alias("n_defaults"))
    both = labelled.sparkSession.createDataFrame([(0,), (1,)], f"{label} int")
    counts = (F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_customers", "n_loans", "n_defaults"))
    return both.join(found, label, "left").select(label, *counts).withColumn("default_rate", F.try_divide("n_defaults", "n_loans"))
