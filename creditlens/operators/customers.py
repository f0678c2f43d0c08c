"""Per-customer collapse of the ledger: aggregates, first delivered row, calendar parts.

All of these are one ``groupBy(customer_id)``: Spark combines partial
aggregates map-side before the shuffle, so a customer holding a third of the
ledger costs one small partial row per input partition, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.nulls import nan_to_null
from creditlens.functions.times import parse_time
from creditlens.workspace import stored

KEY = "customer_id"
AMOUNT = "transaction_amount"
TIME_TEXT = "transaction_datetime"
DELIVERY_ORDER = ("ingested_at", "txn_id")
AGGREGATE_COLUMNS = ("total_amount", "avg_amount", "transaction_count", "std_amount")
CALENDAR_COLUMNS = ("transaction_hour", "transaction_day", "transaction_month", "transaction_year")


def _amount_aggregates(amount: Column) -> list[Column]:
    return [
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_amount"),
        F.avg(amount).alias("avg_amount"),
        F.count(amount).alias("transaction_count"),
        F.stddev_samp(amount).alias("std_amount"),
    ]


def customer_aggregates(txns: DataFrame, key: str = KEY, amount: str = AMOUNT) -> DataFrame:
    """Total, mean, count and sample std of the amounts of each non-null customer.

    NaN amounts count as missing; the total of no amounts is 0 and the std of
    fewer than two amounts is NULL.
    """
    amt = nan_to_null(F.col(amount).cast("double"))
    return (
        txns.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*_amount_aggregates(amt))
    )


def first_row_per_customer(
    txns: DataFrame, key: str = KEY, order_by: tuple[str, ...] = DELIVERY_ORDER
) -> DataFrame:
    """The first delivered row of each customer (NULL customer included), columns unchanged.

    ``min_by`` over a struct of the ordering columns picks the row inside the
    aggregate, so no window sort over the whole ledger is needed.
    """
    cols = txns.columns
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order_by]))
    return txns.groupBy(key).agg(first.alias("_first")).select("_first.*")


def customer_features(
    txns: DataFrame,
    key: str = KEY,
    amount: str = AMOUNT,
    order_by: tuple[str, ...] = DELIVERY_ORDER,
) -> DataFrame:
    """First delivered row of each customer with its four amount aggregates.

    One aggregate computes both, so the ledger is shuffled once.  The NULL
    customer keeps one row whose aggregates are all NULL.
    """
    cols = txns.columns
    amt = nan_to_null(F.col(amount).cast("double"))
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order_by]))
    grouped = txns.groupBy(key).agg(first.alias("_first"), *_amount_aggregates(amt))
    known = F.col(key).isNotNull()
    return grouped.select(
        "_first.*",
        *[F.when(known, F.col(c)).alias(c) for c in AGGREGATE_COLUMNS],
    )


def first_deliveries(txns: DataFrame) -> DataFrame:
    """Each transaction once, as first delivered, with ``n_deliveries``, the number of its ledger rows."""
    first = F.min_by(F.struct(*txns.columns), "ingested_at")
    return txns.groupBy("txn_id").agg(first.alias("row"), F.count("*").alias("n_deliveries")).select("row.*", "n_deliveries")


def cleaned(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of a ledger without repeats.

    A row is quarantined when its time text is not empty and does not parse.  ``event_time``
    replaces the text, NaN amounts become NULL, and product categories lose case, outer white
    space and empty text.

    Texts are read once and the results stored, so neither table reads them again, however often it is used.
    """
    time, text = parse_time(TIME_TEXT), F.col(TIME_TEXT)
    category = F.regexp_replace(F.lower("product_category"), r"^\s+|\s+$", "")
    rows = stored(txns.withColumns({
        "_time": time["utc_time"], "_category": F.nullif(category, F.lit("")),
        # only unreadable text is needed again
        TIME_TEXT: F.when(time["wall_time"].isNull() & (text != ""), text),
    }), "read-deliveries")
    clean = rows.where(text.isNull()).withColumns({
        AMOUNT: nan_to_null(AMOUNT), "value": nan_to_null("value"), "product_category": F.col("_category"), TIME_TEXT: F.col("_time"),
    }).withColumnRenamed(TIME_TEXT, "event_time")
    return clean.drop("_time", "_category"), rows.where(text.isNotNull()).drop("_time", "_category")


def with_calendar_parts(df: DataFrame, time_text: str = TIME_TEXT) -> DataFrame:
    """Replace the time text by its lenient wall time and add hour, day, month and year.

    The offset is dropped, not converted: ``10:00+03:00`` gives hour 10.
    """
    wall = parse_time(F.col(time_text))["wall_time"]
    out = df.withColumn(time_text, wall)
    ts = F.col(time_text)
    return out.select(
        *out.columns,
        F.hour(ts).alias("transaction_hour"),
        F.dayofmonth(ts).alias("transaction_day"),
        F.month(ts).alias("transaction_month"),
        F.year(ts).alias("transaction_year"),
    )


FEATURE_ROW_COLUMNS = (
    "customer_id", "txn_id", "transaction_datetime", "transaction_amount", "product_category",
    "memo", "total_amount", "avg_amount", "transaction_count", "std_amount",
    "transaction_hour", "transaction_day", "transaction_month", "transaction_year",
)


def customer_feature_table(txns: DataFrame) -> DataFrame:
    """All ledger columns of each customer's kept row, its aggregates and calendar parts."""
    return feature_table_from_kept_rows(customer_features(txns))


def feature_table_from_kept_rows(kept: DataFrame) -> DataFrame:
    """Calendar parts and cleaned amount over rows already reduced by ``customer_features``."""
    feats = with_calendar_parts(kept)
    return feats.withColumn(AMOUNT, nan_to_null(F.col(AMOUNT)))


#: Ledger columns behind the feature rows; the kept row is one value to the optimizer, so others must go before.
SOURCE_COLUMNS = ("customer_id", "txn_id", "ingested_at", "transaction_amount", "transaction_datetime", "product_category", "memo")


def customer_feature_rows(txns: DataFrame) -> DataFrame:
    """Model-input rows before cleaning: customer features plus calendar parts of the kept row."""
    return customer_feature_table(txns.select(*SOURCE_COLUMNS)).select(*FEATURE_ROW_COLUMNS)


SCORING_FEATURES = (
    "total_amount", "avg_amount", "transaction_count", "std_amount",
    "transaction_hour", "transaction_day", "transaction_month", "transaction_year",
)


def feature_label_projection(rows: DataFrame, label: str = "target") -> DataFrame:
    """Eight scoring features as an array of doubles, and the label, per non-null customer."""
    return rows.where(F.col(KEY).isNotNull()).select(
        KEY,
        F.array(*[F.col(c).cast("double") for c in SCORING_FEATURES]).alias("features"),
        F.col(label).cast("int").alias("label"),
    )


def scoring_features(rows: DataFrame) -> DataFrame:
    """Eight named double feature columns per non-null customer (for model input)."""
    return rows.where(F.col(KEY).isNotNull()).select(
        KEY, *[F.col(c).cast("double").alias(c) for c in SCORING_FEATURES]
    )


def scoring_rows(txns: DataFrame) -> DataFrame:
    """``scoring_features`` straight from the ledger, reading only the columns behind them."""
    return scoring_features(customer_feature_table(txns.select(*SOURCE_COLUMNS[:5])))
