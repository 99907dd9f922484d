"""Connected components of a link table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """(id, component) for every id of ``links(a, b)``: the smallest reachable id.

    Each pass points the neighbours of a node at the smallest of them, first
    the larger ones and then the smaller ones, until only stars are left; the
    number of passes grows with the logarithm of the longest chain. A hub is a
    partial minimum before the shuffle and one side of a join that adaptive
    execution may split. Null links and links to itself are ignored.
    """
    edges = scratch.table(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a <> b").distinct(), f"{name}-0")
    turn, state = 0, None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = (small.select("a", F.col("m").alias("b"))
                 .union(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())
        new = scratch.table(small, f"{name}-{turn + 1}")
        scratch.drop(f"{name}-{turn}")
        now = new.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        edges, turn = new, turn + 1
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
