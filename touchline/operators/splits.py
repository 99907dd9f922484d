"""Seeded, reproducible splits and samples.

Rows are ordered by ``md5(seed:key)``, a pseudo-random permutation that
depends only on the seed and the key, never on input order or partitioning.
Positions in that order come from ``ordered.rank_rows``, which ranks within
range partitions, so a stratum holding a third of all rows is still ranked by
many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.ordered import rank_rows


def seeded_hash(keys: Sequence[str], seed: int) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys]))


def _positions(df: DataFrame, keys: Sequence[str], seed: int, shuffle: bool,
               group_cols: Sequence[str] = ()) -> DataFrame:
    order = ([seeded_hash(keys, seed)] if shuffle else []) + [F.col(k) for k in keys]
    return rank_rows(df, order, group_cols=list(group_cols), name="_pos")


def split_keys(df: DataFrame, keys: Sequence[str], train_percentage: float = 0.5, seed: int = 42,
               shuffle: bool = True) -> DataFrame:
    """Distinct keys with split 'train' for the first floor(n x p) in seeded
    order (or in key order without shuffle), 'test' for the rest."""
    distinct = df.select(*keys).dropDuplicates(list(keys))
    n = distinct.count()
    n_train = math.floor(n * train_percentage)
    ranked = _positions(distinct, keys, seed, shuffle)
    return ranked.select(*keys, F.when(F.col("_pos") <= n_train, F.lit("train"))
                         .otherwise(F.lit("test")).alias("split"))


def split_three_ways(df: DataFrame, keys: Sequence[str], train_percentage: float = 0.5,
                     validation_percentage: float = 0.25, seed: int = 42, shuffle: bool = True) -> DataFrame:
    """train gets floor(n x t); validation floor(m x v / (1 - t)) of the
    remaining m; test the rest."""
    distinct = df.select(*keys).dropDuplicates(list(keys))
    n = distinct.count()
    n_train = math.floor(n * train_percentage)
    m = n - n_train
    n_val = math.floor(m * validation_percentage / (1 - train_percentage)) if train_percentage < 1 else 0
    ranked = _positions(distinct, keys, seed, shuffle)
    split = (F.when(F.col("_pos") <= n_train, F.lit("train"))
             .when(F.col("_pos") <= n_train + n_val, F.lit("validation")).otherwise(F.lit("test")))
    return ranked.select(*keys, split.alias("split"))


def split_stratified(df: DataFrame, keys: Sequence[str], stratum: str, train_share: float = 0.5,
                     seed: int = 42) -> DataFrame:
    """Per stratum, the first floor(share x stratum rows) in seeded order are
    train. ``df`` must hold one row per key."""
    ranked = _positions(df, keys, seed, True, group_cols=[stratum])
    sizes = df.groupBy(stratum).agg(F.count(F.lit(1)).alias("_size"))
    out = ranked.join(sizes, stratum)
    return out.withColumn("split", F.when(F.col("_pos") <= F.floor(F.col("_size") * train_share),
                                          F.lit("train")).otherwise(F.lit("test"))).drop("_pos", "_size")


def sample_exact(df: DataFrame, keys: Sequence[str], n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows, every row equally likely, the same for the same
    seed and keys: those with the n smallest seeded hashes.

    Rows are counted per leading hash digits (at most 65,536 ranges); whole
    ranges are taken where they are, and only the range that holds the n-th row
    is ordered.
    """
    order = seeded_hash(keys, seed)
    head = F.substring(order, 1, 4)
    taken, cut = 0, None
    for row in sorted(df.groupBy(head.alias("head")).count().collect()):
        if taken + row["count"] > n:
            cut = row["head"]
            break
        taken += row["count"]
    if cut is None:
        return df
    return df.where(head < cut).union(df.where(head == cut).orderBy(order, *keys).limit(n - taken))


def restrict(df: DataFrame, keys: DataFrame, on: Sequence[str], keep: bool = True) -> DataFrame:
    """Rows whose key is in ``keys`` (semi join), or not in it (anti join)."""
    return df.join(keys.select(*on), list(on), "left_semi" if keep else "left_anti")
