"""Population stability: how far current feature values have moved from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.operators.ranks import running_totals

#: Values this close (relative to the edge) count as equal to a bin edge.
CLOSE = 1e-9


def _values(df: DataFrame, features: list[str]) -> DataFrame:
    return df.select(F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features)))
                     .alias("s")).select("s.*")


def decile_edges(rows: DataFrame, features: list[str], parts: int = 10) -> dict[str, list[float]]:
    """Smallest values with at least j / ``parts`` of a feature's non-null values at or below them, equal ones merged."""
    counts = _values(rows, features).where("value IS NOT NULL").groupBy("feature", "value").agg(F.count("*").alias("n"))
    totals = counts.groupBy("feature").agg(F.sum("n").alias("all"))
    placed = running_totals(counts, ["feature"], ["value"], "n", "below").join(totals, "feature")
    reached = placed.withColumn("before", F.expr(f"{parts} * below DIV all")).withColumn("after", F.expr(f"{parts} * (below + n) DIV all"))
    edges: dict[str, list[float]] = {c: [] for c in features}
    # at most parts - 1 edges a feature
    for r in reached.where((F.col("after") > F.col("before")) & (F.col("before") < parts - 1)).orderBy("feature", "value").collect():
        own = edges[r["feature"]]
        if not own or r["value"] - own[-1] > CLOSE * abs(own[-1]):
            own.append(r["value"])
    return edges


def population_stability(training: DataFrame, current: DataFrame, features: list[str], threshold: float = 0.25) -> DataFrame:
    """``feature``, ``n_training``, ``n_current``, ``psi`` and ``drifted`` (index above ``threshold``).

    Bins are the training deciles, right-closed with open outer ends, and one for NULL.  With
    shares t and c of a bin, the index sums (c - t) x ln(c / t); where only one side has rows,
    both counts grow by a half.  Fails when there are no training rows.
    """
    n_training, n_current = training.count(), current.count()
    if not n_training:
        raise ValueError("there are no training rows to compare with")
    edges = decile_edges(training, features)

    def place(value: Column) -> Column:
        return F.coalesce(*(F.when(F.col("feature") == c, F.size(F.filter(
            F.lit(own) if own else F.array().cast("array<double>"), lambda e: value - e > CLOSE * F.abs(e)))) for c, own in edges.items()))

    both = _values(training, features).withColumn("now", F.lit(0)).union(_values(current, features).withColumn("now", F.lit(1)))
    cells = both.groupBy("feature", F.when(F.col("value").isNotNull(), place(F.col("value"))).alias("bin")).agg(
        F.count_if(F.col("now") == 0).alias("t"), F.count_if(F.col("now") == 1).alias("c"))
    half = F.when((F.col("t") == 0) | (F.col("c") == 0), 0.5).otherwise(0.0)
    t, c = (F.col("t") + half) / n_training, (F.col("c") + half) / max(n_current, 1)
    return cells.groupBy("feature").agg(F.sum((c - t) * F.ln(c / t)).alias("psi")).select(
        "feature", F.lit(n_training).cast("long").alias("n_training"), F.lit(n_current).cast("long").alias("n_current"), "psi",
        (F.col("psi") > threshold).alias("drifted"))
