"""Out-of-fold target encoding of a high-cardinality key (the player).

Training rows get the key's success rate over the other folds, so that no
row's own label feeds its encoding; scoring rows get the rate over all
training rows. Keys that are NULL or unseen get the training rate. Folds are
chosen by a seeded hash of the row key. Everything is a grouped aggregate and a
join, so a key holding many rows is pre-aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_of(row_keys=("game_id", "action_id"), folds: int = 5, seed: int = 42):
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in row_keys]), F.lit(folds)).cast("int")


def fit_out_of_fold(train: DataFrame, key: str, label: str, out: str, folds: int = 5,
                    seed: int = 42) -> tuple[DataFrame, DataFrame, float]:
    """Return (train with ``out``, scoring table (key, rate), prior rate)."""
    prior = train.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    tagged = train.withColumn("_fold", fold_of(folds=folds, seed=seed))
    per_fold = tagged.where(F.col(key).isNotNull()).groupBy(key, "_fold").agg(
        F.sum(F.col(label).cast("double")).alias("_fs"), F.count(F.lit(1)).alias("_fn"))
    per_key = per_fold.groupBy(key).agg(F.sum("_fs").alias("_ts"), F.sum("_fn").alias("_tn"))
    oof = per_fold.join(per_key, key).select(
        key, "_fold", F.when(F.col("_tn") > F.col("_fn"),
                             (F.col("_ts") - F.col("_fs")) / (F.col("_tn") - F.col("_fn"))).alias("_r"))
    enc = (tagged.join(oof, [key, "_fold"], "left")
           .withColumn(out, F.coalesce(F.col("_r"), F.lit(prior))).drop("_fold", "_r"))
    table = per_key.select(key, (F.col("_ts") / F.col("_tn")).alias("_rate"))
    return enc, table, prior


def apply_encoding(df: DataFrame, table: DataFrame, key: str, out: str, prior: float) -> DataFrame:
    return (df.join(table, key, "left").withColumn(out, F.coalesce(F.col("_rate"), F.lit(prior)))
              .drop("_rate"))
