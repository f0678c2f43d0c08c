"""Recency / frequency / monetary metrics and the proxy high-risk label.

The label marks the customers of the k-means cluster (on standardized RFM)
whose centre has the highest ``recency - frequency - monetary``: long idle,
few and small payments.  Clustering runs on MLlib; everything around it is
plain DataFrame work over one row per customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.nulls import nan_to_null
from creditlens.functions.times import add_one_day, elapsed_days, parse_time
from creditlens.operators.scale import standardize
from creditlens.workspace import ensure_checkpoint_dir

KEY = "customer_id"
RFM = ("recency", "frequency", "monetary")
Z_RFM = ("z_recency", "z_frequency", "z_monetary")


def parsed_times(txns: DataFrame, time_text: str = "transaction_datetime") -> DataFrame:
    """The ledger with ``wall_time``, ``utc_time`` and ``parse_ok`` of its time text."""
    return txns.withColumn("_t", parse_time(F.col(time_text))).select(
        *txns.columns, "_t.wall_time", "_t.utc_time", "_t.parse_ok"
    )


def split_strict(txns: DataFrame, time_text: str = "transaction_datetime") -> tuple[DataFrame, DataFrame]:
    """Strict parsing: (rows kept, rows quarantined because non-empty time text failed)."""
    return split_parsed(parsed_times(txns, time_text))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``split_strict`` of rows that ``parsed_times`` has read."""
    bad = F.col("parse_ok") == F.lit(False)
    return parsed.where(~bad | F.col("parse_ok").isNull()), parsed.where(bad)


def snapshot_of(parsed: DataFrame, snapshot: dt.datetime | None = None) -> DataFrame:
    """One row: ``snapshot`` (latest utc_time + 24 h, or the given value) and ``n_parsed``."""
    agg = parsed.agg(
        F.max("utc_time").alias("_max"), F.count("utc_time").alias("n_parsed")
    )
    snap = F.lit(snapshot).cast("timestamp_ntz") if snapshot is not None else add_one_day(F.col("_max"))
    return agg.select(snap.alias("snapshot"), "n_parsed")


def _per_customer(parsed: DataFrame, amount: str) -> DataFrame:
    amt = nan_to_null(F.col(amount).cast("double"))
    return parsed.groupBy(KEY).agg(
        F.max("utc_time").alias("last_time"),
        F.count(amt).alias("frequency"),
        F.coalesce(F.sum(amt), F.lit(0.0)).alias("monetary"),
    )


def with_snapshot(per_customer: DataFrame, snapshot: dt.datetime | None) -> DataFrame:
    """Attach the snapshot instant to every customer row.

    The snapshot is the maximum of the per-customer maxima (the NULL customer's
    group included); it enters each row as a scalar subquery, evaluated once.
    The per-customer table is checkpointed first to the session's shared
    folder, so the ledger is scanned and parsed once for both uses.
    """
    if snapshot is not None:
        return per_customer.withColumn("snapshot", F.lit(snapshot).cast("timestamp_ntz"))
    ensure_checkpoint_dir(per_customer.sparkSession)
    per_customer = per_customer.checkpoint()
    snap = per_customer.agg(add_one_day(F.max("last_time")).alias("snapshot"))
    return per_customer.withColumn("snapshot", snap.scalar())


def elapsed_days_per_customer(parsed: DataFrame, snapshot: dt.datetime | None = None) -> DataFrame:
    """Latest utc_time of each non-null customer and whole days from it to the snapshot."""
    per = parsed.groupBy(KEY).agg(F.max("utc_time").alias("last_time"))
    per = with_snapshot(per, snapshot)
    return per.where(F.col(KEY).isNotNull()).select(
        KEY, "last_time", elapsed_days(F.col("snapshot"), F.col("last_time")).alias("elapsed_days")
    )


def rfm_metrics(
    kept: DataFrame, snapshot: dt.datetime | None = None, amount: str = "transaction_amount"
) -> DataFrame:
    """Recency (days since last parsed time), frequency (non-null amounts) and monetary (signed sum).

    Rows without a customer take no part, not even in the snapshot.
    """
    per = with_snapshot(_per_customer(kept.where(F.col(KEY).isNotNull()), amount), snapshot)
    return per.select(
        KEY,
        elapsed_days(F.col("snapshot"), F.col("last_time")).alias("recency"),
        "frequency",
        "monetary",
    )


def rfm_standardized(rfm: DataFrame) -> DataFrame:
    """z-scores of recency, frequency and monetary over customers with a recency."""
    rows = rfm.where(F.col("recency").isNotNull()).select(
        KEY, *[F.col(c).cast("double").alias(c) for c in RFM]
    )
    scaled = standardize(rows, list(RFM))
    return scaled.select(KEY, *[F.col(c).alias("z_" + c) for c in RFM])


def risk_score(r: str, f: str, m: str):
    """Recency minus frequency minus monetary: higher means riskier."""
    return F.col(r) - F.col(f) - F.col(m)


def _layout_independent(points: DataFrame, partitions: int) -> DataFrame:
    """Fixed partition count and in-partition order, so k-means sees the same layout every run.

    MLlib's k-means|| initialisation samples per partition; pinning the layout
    to a function of the key alone makes the fitted clustering repeatable.
    """
    return points.repartition(partitions, KEY).sortWithinPartitions(KEY)


def kmeans_clusters(
    z: DataFrame, k: int = 3, seed: int = 42, max_iter: int = 300, partitions: int = 16
) -> DataFrame:
    """Assign each standardized customer to one of ``k`` clusters, numbered by descending risk.

    MLlib fits with tolerance 0 (stop only when no centre moves).  Afterwards
    the assignment is checked with plain DataFrame Lloyd steps: centres are
    recomputed as member means and points re-assigned until nothing changes,
    so the result is a stable partition (own centre nearest, centre = mean).
    It fails when that takes more than ``max_iter`` steps or a cluster is empty.
    ``partitions`` fixes the layout the fit sees; raise it for very many customers.
    """
    n = z.count()
    if n < k:
        raise ValueError(f"{n} customers cannot form {k} clusters")
    points = _layout_independent(z, partitions)
    assembled = VectorAssembler(inputCols=list(Z_RFM), outputCol="_v").transform(points)
    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=0.0, initMode="k-means||", featuresCol="_v",
        predictionCol="_c",
    ).fit(assembled)
    assigned = model.transform(assembled).select(KEY, *Z_RFM, F.col("_c").cast("int").alias("_c"))
    assigned = _stabilise(assigned, k, max_iter)
    return _renumber_by_risk(assigned)


def _centres(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("_c").agg(*[F.avg(c).alias("c_" + c) for c in Z_RFM])


def _stabilise(assigned: DataFrame, k: int, max_steps: int) -> DataFrame:
    ensure_checkpoint_dir(assigned.sparkSession)
    current = assigned.checkpoint(eager=True)
    for _ in range(max_steps):
        centres = _centres(current).collect()
        if len(centres) < k:
            raise ValueError(f"only {len(centres)} of {k} clusters have members")
        dist = {}
        for row in centres:
            dist[row["_c"]] = sum(
                (F.col(c) - F.lit(row["c_" + c])) ** 2 for c in Z_RFM
            )
        # nearest centre, ties to the smaller cluster id
        best = F.lit(centres[0]["_c"])
        best_d = dist[centres[0]["_c"]]
        for row in centres[1:]:
            d = dist[row["_c"]]
            best = F.when(d < best_d, F.lit(row["_c"])).otherwise(best)
            best_d = F.least(best_d, d)
        own = F.lit(None).cast("double")
        for row in centres:
            own = F.when(F.col("_c") == row["_c"], dist[row["_c"]]).otherwise(own)
        # keep the current cluster unless another centre is strictly nearer
        moved = current.withColumn(
            "_n", F.when(best_d < own - F.lit(1e-12), best).otherwise(F.col("_c"))
        )
        changed = moved.where(F.col("_n") != F.col("_c")).count()
        if changed == 0:
            return current
        current = moved.select(KEY, *Z_RFM, F.col("_n").cast("int").alias("_c")).checkpoint(eager=True)
    raise RuntimeError(f"customers still changed clusters after {max_steps} steps")


def _renumber_by_risk(assigned: DataFrame) -> DataFrame:
    centres = _centres(assigned).withColumn(
        "_risk", risk_score("c_z_recency", "c_z_frequency", "c_z_monetary")
    )
    ordered = centres.select(
        "_c", (F.row_number().over(_risk_window()) - 1).cast("int").alias("cluster")
    )
    return assigned.join(F.broadcast(ordered), "_c").select(KEY, *Z_RFM, "cluster")


def _risk_window():
    from pyspark.sql.window import Window

    # at most k rows: the centre table is tiny
    return Window.orderBy(F.col("_risk").desc(), F.col("_c"))


def cluster_centres(clusters: DataFrame, rfm: DataFrame) -> DataFrame:
    """Size, standardized and unscaled centre, risk score and SSE of each cluster."""
    joined = clusters.join(rfm.select(KEY, *RFM), KEY, "left")
    cent = clusters.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_customers"),
        *[F.avg(c).alias("c_" + c[2:]) for c in Z_RFM],
    )
    means = joined.groupBy("cluster").agg(
        *[F.avg(F.col(c).cast("double")).alias("mean_" + c) for c in RFM]
    )
    sse = (
        clusters.join(F.broadcast(cent.select("cluster", "c_recency", "c_frequency", "c_monetary")), "cluster")
        .groupBy("cluster")
        .agg(
            F.sum(
                (F.col("z_recency") - F.col("c_recency")) ** 2
                + (F.col("z_frequency") - F.col("c_frequency")) ** 2
                + (F.col("z_monetary") - F.col("c_monetary")) ** 2
            ).alias("sse")
        )
    )
    out = cent.join(means, "cluster").join(sse, "cluster")
    out = out.withColumn("risk_score", risk_score("c_recency", "c_frequency", "c_monetary"))
    top = out.agg(F.max_by("cluster", F.struct(F.col("risk_score"), -F.col("cluster"))).alias("_top"))
    out = out.withColumn("is_high_risk", F.col("cluster") == top.scalar())
    return out.select(
        "cluster", "n_customers", "c_recency", "c_frequency", "c_monetary", "risk_score",
        "mean_recency", "mean_frequency", "mean_monetary", "sse", "is_high_risk",
    )


def flag_high_risk_cluster(clusters: DataFrame) -> DataFrame:
    """1 for members of the cluster with the highest mean-centre risk score (ties: smaller id)."""
    scores = clusters.groupBy("cluster").agg(
        (F.avg("z_recency") - F.avg("z_frequency") - F.avg("z_monetary")).alias("_risk")
    )
    top = scores.agg(F.max_by("cluster", F.struct(F.col("_risk"), -F.col("cluster"))).alias("_top"))
    return clusters.select(
        KEY, "cluster", (F.col("cluster") == top.scalar()).cast("int").alias("is_high_risk")
    )


def attach_label(table: DataFrame, labels: DataFrame, flag: str = "is_high_risk") -> DataFrame:
    """Left-join the flag onto ``table`` by customer; customers without a label get 0."""
    lab = labels.select(KEY, F.col(flag).alias("_flag"))
    joined = table.join(lab, KEY, "left")
    return joined.select(*table.columns, F.coalesce(F.col("_flag"), F.lit(0)).cast("int").alias(flag))
