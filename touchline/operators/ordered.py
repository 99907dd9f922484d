"""Order-dependent numbering and running sums without a single-task window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
These helpers range-partition the rows instead, number or sum within each
range partition, and add per-partition offsets taken from a table with at most
(partitions + groups) rows, which is broadcast. They are meant for aggregated
tables (players, distinct scores); the range-partitioned rows are written to
the checkpoint folder once, so the plan above them is not evaluated twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import checkpoint_root


def _order_exprs(order: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def prefix_sums(df: DataFrame, group_cols: list[str], order: list, value_cols: list[str],
                inclusive: bool = False, suffix: str = "_cum") -> DataFrame:
    """Add ``<value><suffix>``: the sum of ``value`` over rows before this one
    (and this one, if ``inclusive``) in ``order`` within ``group_cols``.

    ``order`` must be a total order within a group for the result to be
    deterministic. NULL group keys form a group of their own.
    """
    order_exprs = _order_exprs(order)
    # Both branches below must see the same rows in the same partitions, and the
    # upstream plan must run once: the range-partitioned rows are checkpointed
    # to the shared checkpoint folder (a reliable checkpoint, not a local one).
    checkpoint_root(df.sparkSession)
    keyed = (df.repartitionByRange(*[F.col(g) for g in group_cols], *order_exprs)
             .withColumn("_pid", F.spark_partition_id())).checkpoint()
    frame_end = Window.currentRow if inclusive else -1
    local_w = (Window.partitionBy("_pid", *group_cols).orderBy(*order_exprs)
               .rowsBetween(Window.unboundedPreceding, frame_end))
    local = keyed.select("*", *[F.coalesce(F.sum(c).over(local_w), F.lit(0)).alias(f"_{c}_local")
                                for c in value_cols])
    totals = keyed.groupBy("_pid", *group_cols).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(f"_{c}_part") for c in value_cols])
    off_w = (Window.partitionBy(*group_cols).orderBy("_pid")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_pid", *group_cols, *[
        F.coalesce(F.sum(f"_{c}_part").over(off_w), F.lit(0)).alias(f"_{c}_off") for c in value_cols])
    lhs, rhs = local.alias("_l"), F.broadcast(offsets.alias("_r"))
    cond = [F.col("_l._pid") == F.col("_r._pid")]
    cond += [F.col(f"_l.{g}").eqNullSafe(F.col(f"_r.{g}")) for g in group_cols]
    out = lhs.join(rhs, cond)
    return out.select(*[F.col(f"_l.{c}") for c in df.columns],
                      *[(F.col(f"_l._{c}_local") + F.col(f"_r._{c}_off")).alias(f"{c}{suffix}")
                        for c in value_cols])


def rank_rows(df: DataFrame, order: list, group_cols: list[str] | None = None,
              name: str = "rank") -> DataFrame:
    """1-based row number by ``order`` within ``group_cols`` (global if none).

    The order must be total (end it with a key) so that ties are settled.
    """
    group_cols = group_cols or []
    tmp = df.withColumn("_one", F.lit(1).cast("long"))
    out = prefix_sums(tmp, group_cols, order, ["_one"], inclusive=True, suffix="_n")
    return out.withColumn(name, F.col("_one_n").cast("int")).drop("_one", "_one_n")
