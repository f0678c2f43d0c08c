"""Classification metrics and exact ROC AUC, grouped by any keys (run, model family, fold).

AUC counts, for every (positive, negative) pair, 1 when the positive scores
higher and 1/2 on a tie.  Scores are first collapsed to (group, score)
counts, so the pairwise sum becomes a running count of negatives below each
distinct score: no pairs are formed and no binning is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.ranks import running_totals


def classification_metrics(df: DataFrame, keys: list[str], label: str = "label", predicted: str = "predicted") -> DataFrame:
    """n_test, accuracy, precision, recall and F1 (class 1 positive; 0 when a denominator is 0)."""
    y, p = F.col(label), F.col(predicted)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(y == p).alias("_correct"),
        F.count_if((y == 1) & (p == 1)).alias("_tp"),
        F.count_if(p == 1).alias("_pp"),
        F.count_if(y == 1).alias("_ap"),
    )
    prec = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_pp")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_ap")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * F.col("_tp").cast("double"), F.col("_pp") + F.col("_ap")), F.lit(0.0))
    return agg.select(
        *keys, "n_test",
        F.try_divide(F.col("_correct").cast("double"), F.col("n_test")).alias("accuracy"),
        prec.alias("precision"), rec.alias("recall"), f1.alias("f1"),
    )


def roc_auc(df: DataFrame, keys: list[str], label: str = "label", score: str = "risk_score") -> DataFrame:
    """Exact AUC per group with n_pos and n_neg; NULL when a class is absent."""
    by_score = df.groupBy(*keys, F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) == 0).alias("_neg"),
    )
    agg = running_totals(by_score, keys, ["_s"], "_neg", "_neg_below").groupBy(*keys).agg(
        F.sum("_pos").alias("n_pos"),
        F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_wins"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_wins") / (F.col("n_pos") * F.col("n_neg")))
    return agg.select(*keys, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("roc_auc"))


def calibration(df: DataFrame, keys: list[str], label: str = "label", score: str = "risk_score", parts: int = 10) -> DataFrame:
    """Mean score and observed rate of class 1 in each score decile of each group.

    A decile is 1 plus the whole part of ``parts`` x the share of rows with a lower score, so
    equal scores stay together.  NaN scores take no part; deciles without rows are absent.
    """
    scores = df.where(~F.isnan(score)).groupBy(*keys, F.col(score).alias("_s")).agg(
        F.count("*").alias("_n"), F.count_if(F.col(label) == 1).alias("_pos"))
    totals = scores.groupBy(*keys).agg(F.sum("_n").alias("_all"))
    decile = F.floor(parts * F.col("_below") / F.col("_all")).cast("int") + 1
    return running_totals(scores, keys, ["_s"], "_n", "_below").join(totals, keys).groupBy(*keys, decile.alias("decile")).agg(
        F.sum("_n").alias("n_scores"), (F.sum(F.col("_s") * F.col("_n")) / F.sum("_n")).alias("mean_score"),
        (F.sum("_pos") / F.sum("_n")).alias("high_risk_rate"))


FAMILY_ORDER = {"logreg": 0, "rf": 1}


def champion_family(aucs: dict[str, float | None]) -> str:
    """The family with the highest AUC; on equal AUC the earlier family (logreg) wins.

    A test split without one of the classes gives no AUC; a family without one ranks last.
    """
    scored = [(f, -1.0 if a is None else a) for f, a in aucs.items()]
    return min(scored, key=lambda fa: (-fa[1], FAMILY_ORDER.get(fa[0], len(FAMILY_ORDER)), fa[0]))[0]


def pick_champion(board: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: the family with the highest non-null AUC (logistic regression wins ties)."""
    fam_rank = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in FAMILY_ORDER.items() for x in (F.lit(k), F.lit(v))]), F.col("family")),
        F.lit(len(FAMILY_ORDER)),
    )
    scored = board.where(F.col("roc_auc").isNotNull()).withColumn("_fo", fam_rank)
    best = scored.groupBy(*keys).agg(
        F.max_by(F.struct("family", "params", "roc_auc"), F.struct(F.col("roc_auc"), -F.col("_fo"), F.col("family"))).alias("_b")
    ).select(*keys, "_b.family", "_b.params", "_b.roc_auc")
    other = board.select(*keys, F.col("family").alias("_of"), F.col("roc_auc").alias("_oa"))
    runner = best.join(other, keys).where(F.col("_of") != F.col("family")).groupBy(*keys).agg(
        F.max("_oa").alias("runner_up_auc")
    )
    return best.join(runner, keys, "left").select(*keys, "family", "params", "roc_auc", "runner_up_auc")
