"""Column profiling of a table: every section covers all columns in a fixed number of passes.

Wide single-row aggregates compute one statistic per column in one scan;
per-value counts go through one ``groupBy(column, value)`` over an exploded
long form, which Spark pre-aggregates map-side, so hot values (a currency
code on every row) never gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditlens.functions.nulls import is_missing, nan_to_null
from creditlens.operators.ranks import exact_quantiles

N_BINS = 30
QUARTILES = [0.25, 0.5, 0.75]


def _num(c: str) -> Column:
    return nan_to_null(F.col(c).cast("double"))


def _stack(wide: DataFrame, cols: list[str], fields: dict[str, str]) -> DataFrame:
    """Turn one wide row of ``{col}__{stat}`` values into one row per column."""
    arr = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{k}").alias(v) for k, v in fields.items()])
            for c in cols
        ]
    )
    return wide.select(F.explode(arr).alias("s")).select("s.*")


def _presence(df: DataFrame) -> list[Column]:
    return [F.count(F.lit(1)).alias("_rows"), *[F.count_if(~is_missing(df, c)).alias(f"{c}__nn") for c in df.columns]]


def _moments(cols: list[str]) -> list[Column]:
    aggs = []
    for c in cols:
        v = _num(c)
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__std"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    return aggs


def _pairs(cols: list[str]) -> list[Column]:
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            x, y = _num(a), _num(b)
            tag = f"{a}__{b}"
            aggs += [F.regr_count(y, x).alias(f"{tag}__n"), F.regr_sxy(y, x).alias(f"{tag}__sxy"),
                     F.regr_sxx(y, x).alias(f"{tag}__sxx"), F.regr_syy(y, x).alias(f"{tag}__syy")]
    return aggs


def totals(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row, from one pass, with all that ``overview``, ``missing_counts``, ``numeric_summary``, the range of ``histogram`` and
    ``correlation_matrix`` need to know of the table; each takes it as ``known``.
    """
    return df.agg(*_presence(df), *_moments(cols), *_pairs(cols))


def _counted(df: DataFrame, counts: DataFrame | None) -> tuple[DataFrame, Callable[[str], Column], Column]:
    """Rows, the value of a column in them, and the number of table rows that each stands for.

    These are the table's own rows, or its ``number_counts`` where they are known.
    """
    if counts is None:
        return df, _num, F.lit(1)
    return counts, lambda c: F.when(F.col("column_name") == c, F.col("value")), F.col("n")


def overview(df: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per column: 1-based position, Spark type name, non-null count; table row and column counts."""
    fields = df.schema.fields
    wide = df.agg(*_presence(df)) if known is None else known
    arr = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"{f.name}__nn").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return wide.select(F.explode(arr).alias("s"), "_rows").select(
        "s.*", F.col("_rows").alias("n_rows"), F.lit(len(fields)).alias("n_columns")
    )


def quartiles(df: DataFrame, cols: list[str], relative_error: float = 0.0, counts: DataFrame | None = None) -> dict[str, list[float | None]]:
    """The three quartiles of each column: exact, or approximate in one pass when ``relative_error`` > 0.

    ``counts`` holds the ``number_counts`` where they are known already.
    """
    if relative_error <= 0:
        return exact_quantiles(df, cols, QUARTILES, counts)
    accuracy = max(1, int(round(1.0 / relative_error)))
    row = df.agg(*[F.percentile_approx(_num(c), QUARTILES, accuracy).alias(c) for c in cols]).first()
    return {c: row[c] or [None] * 3 for c in cols}


def numeric_summary(df: DataFrame, cols: list[str], relative_error: float = 0.0,
                    found: dict[str, list[float | None]] | None = None, known: DataFrame | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles (exact or approximate) and max per column.

    ``found`` holds the ``quartiles`` where they are known already.
    """
    found = found or quartiles(df, cols, relative_error)
    wide = (df.agg(*_moments(cols)) if known is None else known).select(
        "*", *[F.lit(q).cast("double").alias(f"{c}__{k}") for c in cols for k, q in zip(("q25", "q50", "q75"), found[c])])
    names = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    return _stack(wide, cols, {n: n for n in names})


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, count) for every non-null value of every text column."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                            for c in cols])).alias("s")
    ).select("s.*").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").count()


def categorical_summary(df: DataFrame, cols: list[str], counts: DataFrame | None = None) -> DataFrame:
    """count, distinct count, most frequent value (ties: smallest) and its count per text column.

    ``counts`` holds the ``value_counts`` where they are known already.
    """
    vc = value_counts(df, cols) if counts is None else counts
    per = vc.groupBy("column_name").agg(
        F.sum("count").alias("count"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min_by(F.struct(F.col("value"), F.col("count")), F.struct(-F.col("count"), F.col("value"))).alias("_top"),
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    return (
        names.join(per, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
            F.col("_top.value").alias("top"),
            F.col("_top.count").alias("top_freq"),
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def top_values(df: DataFrame, cols: list[str], k: int = 20, counts: DataFrame | None = None) -> DataFrame:
    """The ``k`` most frequent values per column, ranked by count then code-point order.

    ``row_number() <= k`` lets Spark keep only k rows per column in each task
    before the window shuffle, so high-cardinality text stays distributed.
    ``counts`` holds the ``value_counts`` where they are known already.
    """
    vc = value_counts(df, cols) if counts is None else counts
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value"))
    return (
        vc.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column_name", F.col("rank").cast("int"), "value", "count")
    )


def approx_top_values(df: DataFrame, cols: list[str], k: int = 20, tracked: int = 10_000) -> DataFrame:
    """Like ``top_values`` by one frequent-items sketch for each column, however many distinct values there are.

    A sketch follows about ``tracked`` values and merges across tasks.  Counts are off by at most 3.5 / ``tracked`` of the
    column's values (0.035 %).
    """
    # the values next to the last rank come along, so that ties are ordered by value
    wide = df.agg(*(F.call_function("approx_top_k", F.col(c), F.lit(2 * k), F.lit(tracked)).alias(f"_{i}") for i, c in enumerate(cols)))
    found = F.concat(*(F.transform(f"_{i}", lambda t: F.struct(F.lit(c).alias("column_name"), t["item"].alias("value"), t["count"].alias("count")))
                       for i, c in enumerate(cols)))
    ranked = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value"))
    return wide.select(F.inline(found)).where("value IS NOT NULL").withColumn("rank", F.row_number().over(ranked).cast("int")).where(
        F.col("rank") <= k).select("column_name", "rank", "value", "count")


def missing_counts(df: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(column_name, position, n_missing, pct_missing) for every column, NaN counted as missing."""
    wide = df.agg(*_presence(df)) if known is None else known
    arr = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), (F.col("_rows") - F.col(f"{c}__nn")).alias("n_missing"))
          for i, c in enumerate(df.columns)]
    )
    return wide.select(F.explode(arr).alias("s"), "_rows").select(
        "s.*", F.try_divide(F.col("s.n_missing") * F.lit(100.0), F.col("_rows")).alias("pct_missing")
    )


def missing_report(df: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Columns with at least one missing value, most missing first (ties by name)."""
    mc = missing_counts(df, known).where(F.col("n_missing") > 0)
    w = Window.orderBy(F.col("n_missing").desc(), F.col("column_name"))
    # one row per column: this window sorts at most a few hundred rows
    return mc.select(
        "column_name", "n_missing", "pct_missing", F.row_number().over(w).cast("int").alias("rank")
    )


def box_stats(df: DataFrame, cols: list[str], relative_error: float = 0.0,
              found: dict[str, list[float | None]] | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Quartiles, IQR fences, whiskers (actual data values) and outlier counts per column.

    Pass one computes the quartiles; pass two applies the fences as literals
    to find whiskers and count outliers exactly.  ``found`` holds the
    ``quartiles``, ``counts`` the ``number_counts`` where they are known already.
    """
    found = found or quartiles(df, cols, relative_error, counts)
    rows, value, n = _counted(df, counts)
    fences = {}
    for c in cols:
        q1, med, q3 = found[c]
        if q1 is None:
            fences[c] = (None, None, None, None, None, None)
            continue
        iqr = q3 - q1
        fences[c] = (q1, med, q3, iqr, q1 - 1.5 * iqr, q3 + 1.5 * iqr)
    aggs = []
    for c in cols:
        lo, hi = fences[c][4], fences[c][5]
        v = value(c)
        if lo is None:
            aggs += [F.lit(None).cast("double").alias(f"{c}__lw"), F.lit(None).cast("double").alias(f"{c}__uw"),
                     F.lit(0).cast("long").alias(f"{c}__out")]
            continue
        aggs += [
            F.min(F.when(v >= F.lit(lo), v)).alias(f"{c}__lw"),
            F.max(F.when(v <= F.lit(hi), v)).alias(f"{c}__uw"),
            F.coalesce(F.sum(F.when((v < F.lit(lo)) | (v > F.lit(hi)), n)), F.lit(0)).alias(f"{c}__out"),
        ]
    w = rows.agg(*aggs).first()
    boxes = []
    for c in cols:
        q1, med, q3, iqr, lo, hi = fences[c]
        boxes.append((c, q1, med, q3, iqr, lo, hi, w[f"{c}__lw"], w[f"{c}__uw"], int(w[f"{c}__out"])))
    return df.sparkSession.createDataFrame(
        boxes,
        "column_name string, q1 double, median double, q3 double, iqr double, lower_fence double, "
        "upper_fence double, lower_whisker double, upper_whisker double, n_outliers bigint",
    )


def outlier_rows(df: DataFrame, box: DataFrame, cols: list[str], carry: list[str]) -> DataFrame:
    """Every (column, row) whose value lies strictly outside that column's fences."""
    fences = {r["column_name"]: (r["lower_fence"], r["upper_fence"]) for r in box.collect()}
    parts = []
    for c in cols:
        lo, hi = fences.get(c, (None, None))
        if lo is None:
            continue
        v = _num(c)
        parts.append(
            F.when((v < F.lit(lo)) | (v > F.lit(hi)),
                   F.struct(F.lit(c).alias("column_name"), v.alias("value")))
        )
    if not parts:
        return df.sparkSession.createDataFrame([], "column_name string, value double").select(
            F.lit(None).cast("string").alias("column_name"), *[F.lit(None).alias(x) for x in carry],
            F.lit(None).cast("double").alias("value")).limit(0)
    hits = df.select(*carry, F.explode(F.array(*parts)).alias("o")).where("o IS NOT NULL")
    return hits.select("o.column_name", *carry, "o.value")


def histogram(df: DataFrame, cols: list[str], bins: int = N_BINS, known: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Equal-width bin counts from min to max (last bin closed), all bins present.

    A constant column spans value - 0.5 to value + 0.5.  The bin index from
    division is corrected against the stated edges so floating-point rounding
    never puts a value in a neighbouring bin.  ``counts`` holds the ``number_counts`` where they are known already.
    """
    spark = df.sparkSession
    mm = (df.agg(*[x for c in cols for x in (F.min(_num(c)).alias(f"{c}__min"), F.max(_num(c)).alias(f"{c}__max"))]) if known is None else known).first()
    rows, value, n = _counted(df, counts)
    ranges = {}
    for c in cols:
        lo, hi = mm[f"{c}__min"], mm[f"{c}__max"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        ranges[c] = (lo, (hi - lo) / bins)
    parts = []
    for c, (start, w) in ranges.items():
        v = value(c)
        b = F.floor((v - F.lit(start)) / F.lit(w)).cast("int") + 1
        b = F.least(F.greatest(b, F.lit(1)), F.lit(bins))
        lower = F.lit(start) + (b - 1).cast("double") * F.lit(w)
        upper = F.lit(start) + b.cast("double") * F.lit(w)
        b = F.when((v < lower) & (b > 1), b - 1).when((v >= upper) & (b < bins), b + 1).otherwise(b)
        parts.append(F.when(v.isNotNull(), F.struct(F.lit(c).alias("column_name"), b.alias("bin"))))
    grid_rows = [
        (c, i, start + (i - 1) * w, start + i * w) for c, (start, w) in ranges.items() for i in range(1, bins + 1)
    ]
    grid = spark.createDataFrame(grid_rows, "column_name string, bin int, lower double, upper double")
    if not parts:
        return grid.withColumn("count", F.lit(0).cast("long"))
    filled = (
        rows.select(n.alias("n"), F.explode(F.array(*parts)).alias("h"))
        .where("h IS NOT NULL")
        .groupBy("h.column_name", "h.bin")
        .agg(F.sum("n").alias("count"))
    )
    return grid.join(filled, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).alias("count")
    )


def correlation_matrix(df: DataFrame, cols: list[str], known: DataFrame | None = None) -> DataFrame:
    """Pearson correlation and pair count of every ordered column pair, diagonal included.

    Uses the ``regr_*`` aggregates, which skip rows where either value is
    missing and give NULL (not an error) for a constant column.
    """
    r = (df.agg(*_pairs(cols)) if known is None else known).first()
    rows = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            tag = f"{a}__{b}"
            n, sxy, sxx, syy = r[f"{tag}__n"], r[f"{tag}__sxy"], r[f"{tag}__sxx"], r[f"{tag}__syy"]
            corr = None
            if n is not None and n >= 2 and sxx and syy and sxx > 0 and syy > 0:
                corr = 1.0 if a == b else max(-1.0, min(1.0, sxy / (sxx * syy) ** 0.5))
            rows.append((a, b, int(n or 0), corr))
            if a != b:
                rows.append((b, a, int(n or 0), corr))
    return df.sparkSession.createDataFrame(rows, "column_a string, column_b string, n_pairs bigint, correlation double")


def approx_distinct(df: DataFrame, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Non-null count and approximate distinct count per column.

    HyperLogLog++ (bounded memory) for every column in one pass; columns whose
    estimate is small are then counted exactly, which is cheap for them.
    """
    vals = {c: (_num(c) if df.schema[c].dataType.typeName() in ("double", "float") else F.col(c)) for c in df.columns}
    wide = df.agg(
        *[F.count(v).alias(f"{c}__nn") for c, v in vals.items()],
        *[F.approx_count_distinct(v, rsd).alias(f"{c}__d") for c, v in vals.items()],
    ).first()
    small = [c for c in df.columns if wide[f"{c}__d"] < 2 * exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(vals[c]).alias(c) for c in small]).first()
        exact = {c: row[c] for c in small}
    rows = [(c, int(wide[f"{c}__nn"]), int(exact.get(c, wide[f"{c}__d"]))) for c in df.columns]
    return df.sparkSession.createDataFrame(rows, "column_name string, non_null bigint, n_distinct_approx bigint")


def preview(df: DataFrame, order_by: list[str], cols: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by`` with a 1-based ordinal (a top-n, not a full sort)."""
    head = df.orderBy(*order_by).limit(n).select(*cols, *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)])
    w = Window.orderBy(*[F.col(f"_o{i}") for i in range(len(order_by))])
    # at most n rows reach this window
    return head.select(F.row_number().over(w).cast("int").alias("ordinal"), *cols)
