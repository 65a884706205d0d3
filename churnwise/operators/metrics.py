"""Evaluation metrics computed exactly with DataFrame operations.

Ranking metrics (ROC-AUC, average precision) need running sums over scores sorted from high to
low. A window over all scores would run in one task, so scores are first reduced to distinct
values with per-score positive and negative counts, then put in fixed score buckets: bucket
totals (a few thousand rows) give each bucket's offset, and the running sums run inside buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORE_BUCKETS = 4096


def _score_bucket(score: str) -> F.Column:
    b = F.floor(F.col(score) * SCORE_BUCKETS).cast("int")
    return F.least(F.greatest(b, F.lit(0)), F.lit(SCORE_BUCKETS - 1))


def ranking_sums(df: DataFrame, label: str, score: str) -> DataFrame:
    """Per distinct score: positives, negatives, and counts of higher-scored positives and rows
    and of lower-scored negatives. Scores are expected in [0, 1] (others share edge buckets)."""
    per_score = df.groupBy(F.col(score).alias("s")).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((F.lit(1) - F.col(label)).cast("long")).alias("neg"))
    per_score = per_score.withColumn("b", _score_bucket("s"))
    totals = per_score.groupBy("b").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    desc = Window.orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    asc = Window.orderBy(F.col("b")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "b", F.coalesce(F.sum("bp").over(desc), F.lit(0)).alias("pos_above_b"),
        F.coalesce(F.sum(F.col("bp") + F.col("bn")).over(desc), F.lit(0)).alias("rows_above_b"),
        F.coalesce(F.sum("bn").over(asc), F.lit(0)).alias("neg_below_b"))
    within_desc = Window.partitionBy("b").orderBy(F.col("s").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    within_asc = Window.partitionBy("b").orderBy(F.col("s")).rowsBetween(
        Window.unboundedPreceding, -1)
    # offsets has one row per non-empty bucket: at most SCORE_BUCKETS rows
    ranked = per_score.join(F.broadcast(offsets), "b").select(
        "s", "pos", "neg",
        (F.col("pos_above_b") + F.coalesce(F.sum("pos").over(within_desc), F.lit(0))).alias("pos_above"),
        (F.col("rows_above_b") + F.coalesce(F.sum(F.col("pos") + F.col("neg")).over(within_desc), F.lit(0)))
        .alias("rows_above"),
        (F.col("neg_below_b") + F.coalesce(F.sum("neg").over(within_asc), F.lit(0))).alias("neg_below"))
    return ranked


def binary_metrics(df: DataFrame, label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """rows, roc_auc, pr_auc (average precision), precision, recall, f1 at score >= threshold,
    brier. ROC-AUC counts ties half; average precision sums recall steps times precision at
    each distinct score, no interpolation. Ranking metrics are null without both classes."""
    ranked = ranking_sums(df, label, score)
    rank_agg = ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.lit(0.5) * F.col("neg"))).alias("_auc_num"),
        F.sum(F.when(F.col("pos") > 0, F.col("pos").cast("double")
                     * (F.col("pos_above") + F.col("pos")).cast("double")
                     / (F.col("rows_above") + F.col("pos") + F.col("neg")).cast("double"))).alias("_ap_num"))
    y = F.col(label).cast("double")
    hit = F.col(score) >= threshold
    point = df.agg(
        F.count(F.lit(1)).alias("rows"), F.sum(y).alias("_p"), F.sum(F.lit(1.0) - y).alias("_n"),
        F.count_if(hit & (y == 1)).alias("_tp"), F.count_if(hit).alias("_pp"),
        F.avg(F.pow(F.col(score) - y, 2)).alias("brier"))
    both = point.withColumn("_k", F.lit(1)).join(rank_agg.withColumn("_k", F.lit(1)), "_k")
    precision = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_pp").cast("double")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_p")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    has_both = (F.col("_p") > 0) & (F.col("_n") > 0)
    return both.select(
        "rows",
        F.when(has_both, F.col("_auc_num") / (F.col("_p") * F.col("_n"))).alias("roc_auc"),
        F.when(has_both, F.col("_ap_num") / F.col("_p")).alias("pr_auc"),
        precision.alias("precision"), recall.alias("recall"), f1.alias("f1"), "brier")


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """rows, mae, rmse and r2 (null when every label is equal)."""
    err = F.col(prediction) - F.col(label)
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"),
                   F.avg(err * err).alias("_mse"), F.sum(err * err).alias("_sse"),
                   F.var_pop(F.col(label)).alias("_var"))
    return stats.select(
        "rows", "mae", F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_sse") / (F.col("_var") * F.col("rows")))
        .alias("r2"))
