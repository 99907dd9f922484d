"""Evaluation of probability predictions as DataFrames.

Every metric is grouped: ``group_cols`` name the groups, and ``with_total``
adds one group over all rows, whose group columns are NULL. Exact AUC and ROC
points need cumulative class counts in score order; they are computed on the
table of distinct scores with ``ordered.prefix_sums``, never in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.ordered import prefix_sums

EPS = 2.0 ** -52
_SCOPE = "_is_total"


def clipped_log_loss(p: Column, y: Column, eps: float = EPS) -> Column:
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return -(y * F.log(q) + (1 - y) * F.log(1 - q))


def _scoped(df: DataFrame, group_cols: Sequence[str], with_total: bool) -> tuple[DataFrame, list[str]]:
    """Rows in their own group and, with ``with_total``, again in the total group.

    A scope flag keeps the total apart from a group whose key is NULL.
    """
    if not with_total:
        return df.withColumn(_SCOPE, F.lit(False)), [_SCOPE, *group_cols]
    out = df.withColumn(_SCOPE, F.explode(F.array(F.lit(False), F.lit(True))))
    for g in group_cols:
        out = out.withColumn(g, F.when(~F.col(_SCOPE), F.col(g)))
    return out, [_SCOPE, *group_cols]


def _summary(s: DataFrame, keys: list[str], p: str, y: str, threshold: float) -> DataFrame:
    pred = F.col(p) > threshold
    pos = F.col(y) == 1
    return s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pos).alias("n_pos"),
        F.count_if(~pos).alias("n_neg"),
        F.avg((F.col(p) - F.col(y)) * (F.col(p) - F.col(y))).alias("brier"),
        F.avg(clipped_log_loss(F.col(p), F.col(y))).alias("log_loss"),
        F.avg(F.col(y).cast("double")).alias("base_rate"),
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & ~pos).alias("tn"),
        F.count_if(~pred & pos).alias("fn"),
    )


def _auc(s: DataFrame, keys: list[str], p: str, y: str) -> DataFrame:
    counts = s.groupBy(*keys, F.col(p).alias("_score")).agg(
        F.count_if(F.col(y) == 1).alias("_pos"), F.count_if(F.col(y) != 1).alias("_neg"))
    cum = prefix_sums(counts, keys, ["_score"], ["_neg"], inclusive=False, suffix="_below")
    agg = cum.groupBy(*keys).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_u"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_u") / (F.col("n_pos") * F.col("n_neg")))
    return agg.select(*keys, "n_pos", "n_neg", auc.alias("roc_auc"))


def summary_metrics(df: DataFrame, p: str = "p", y: str = "y", group_cols: Sequence[str] = (),
                    with_total: bool = False, threshold: float = 0.5) -> DataFrame:
    """n, class counts, Brier score, clipped log loss, base rate and confusion
    counts at ``threshold`` (class 1 when p > threshold), per group."""
    s, keys = _scoped(df, group_cols, with_total)
    return _summary(s, keys, p, y, threshold).drop(_SCOPE)


def roc_auc(df: DataFrame, p: str = "p", y: str = "y", group_cols: Sequence[str] = (),
            with_total: bool = False) -> DataFrame:
    """Exact AUC per group: the share of (positive, negative) pairs in which the
    positive scores higher, ties counting one half; NULL for a one-class group."""
    s, keys = _scoped(df, group_cols, with_total)
    return _auc(s, keys, p, y).drop(_SCOPE)


def roc_auc_binned(df: DataFrame, p: str = "p", y: str = "y", group_cols: Sequence[str] = (),
                   with_total: bool = False, bins: int = 1000) -> DataFrame:
    """Approximate AUC from scores grouped into ``bins`` equal bins on [0, 1];
    each step is a small aggregate, so it suits very large prediction tables."""
    b = F.least(F.greatest(F.floor(F.col(p) * bins), F.lit(0)), F.lit(bins - 1)).cast("double")
    out = roc_auc(df.withColumn(p, b), p, y, group_cols, with_total)
    return out.withColumnRenamed("roc_auc", "roc_auc_approx")


def roc_curve(df: DataFrame, p: str = "p", y: str = "y") -> DataFrame:
    """One row per distinct score as threshold: tp and fp count rows with
    p >= threshold; rates are NULL when a class is empty."""
    counts = df.groupBy(F.col(p).alias("threshold")).agg(
        F.count_if(F.col(y) == 1).alias("_pos"), F.count_if(F.col(y) != 1).alias("_neg"))
    cum = prefix_sums(counts, [], [F.col("threshold").desc()], ["_pos", "_neg"], inclusive=True, suffix="_ge")
    totals = cum.agg(F.max("_pos_ge").alias("P"), F.max("_neg_ge").alias("N")).first()
    P, N = totals["P"] or 0, totals["N"] or 0
    rate = lambda c, d: (F.col(c) / F.lit(d)) if d else F.lit(None).cast("double")
    return cum.select("threshold", F.col("_pos_ge").alias("tp"), F.col("_neg_ge").alias("fp"),
                      rate("_pos_ge", P).alias("tpr"), rate("_neg_ge", N).alias("fpr"))


def normalized_metrics(df: DataFrame, p: str = "p", y: str = "y", group_cols: Sequence[str] = (),
                       with_total: bool = False) -> DataFrame:
    """Base rate; Brier and log loss, also divided by those of predicting the
    base rate; and exact AUC. The metrics are NULL for a one-class group."""
    s, keys = _scoped(df, group_cols, with_total)
    summ = _summary(s, keys, p, y, 0.5).alias("_s")
    auc = _auc(s, keys, p, y).alias("_a")
    cond = [F.col(f"_s.{k}").eqNullSafe(F.col(f"_a.{k}")) for k in keys]
    j = summ.join(auc, cond, "left")
    r = F.col("_s.base_rate")
    two = (F.col("_s.n_pos") > 0) & (F.col("_s.n_neg") > 0)
    ent = -(r * F.log(r) + (1 - r) * F.log(1 - r))
    return j.select(
        *[F.col(f"_s.{k}").alias(k) for k in group_cols], r.alias("base_rate"),
        F.when(two, F.col("_s.brier")).alias("brier"),
        F.when(two, F.col("_s.brier") / (r * (1 - r))).alias("brier_norm"),
        F.when(two, F.col("_s.log_loss")).alias("log_loss"),
        F.when(two, F.col("_s.log_loss") / ent).alias("log_loss_norm"),
        F.when(two, F.col("_a.roc_auc")).alias("roc_auc"))
