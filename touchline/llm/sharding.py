"""Shards of bounded size by extendible hashing.

A row's shard is a prefix of the bits of its key's hash. The directory starts
with the prefix length that the total size asks for; only shards above the
limit are split on another bit, until all fit. Adding data later splits the
shards it overfills and leaves all others as they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.scratch import Scratch
from touchline.operators.ordered import prefix_sums

SPARE_BITS = 6


def _prefix(bits: int | Column) -> Column:
    """The first ``bits`` bits of the hash as a number."""
    return F.expr("0L") if isinstance(bits, int) and bits == 0 else F.shiftrightunsigned("hash", 64 - bits)


def _leaves(cells: DataFrame, start: int, stop: int, max_bytes: int) -> DataFrame:
    """(cell, depth) for each ``stop``-bit cell below a prefix that fits, with the shortest such prefix."""
    depths = F.sequence(F.lit(start), F.lit(stop))
    above = cells.select("cell", "bytes", "rows", F.explode(depths).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftright(cell, {stop} - depth)"))
    fits = above.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")).where(
        (F.col("bytes") <= max_bytes) | (F.col("rows") == 1)).select("depth", "prefix")
    return above.select("cell", "depth", "prefix").join(fits, ["depth", "prefix"]).groupBy("cell").agg(F.min("depth").alias("depth"))


def assign_shards(rows: DataFrame, key_cols: list[str], size: Column, max_bytes: int, name: str = "shard") -> DataFrame:
    """``rows`` with their shard in a last column ``name``; no shard holds more than ``max_bytes``.

    The shard is the hash prefix in binary digits, ``*`` for the empty prefix.
    ``size`` gives a row's bytes, NULL counts as 0. A single row above the limit
    has a shard of its own. Rows with equal keys have equal hashes: if together
    they exceed the limit, numbered pages (``-0``, ``-1`` ...) follow the prefix.
    All rows and other columns are kept; an existing column ``name`` is replaced.
    """
    scratch = Scratch(rows.sparkSession, "shards")
    rows = rows.drop(name)
    # the caller's columns travel as one, so that none can clash with those used here
    hashed = rows.select(F.struct("*").alias("row"), F.xxhash64(*key_cols).alias("hash"), F.coalesce(size, F.lit(0)).cast("long").alias("bytes"))
    narrow = scratch.table(hashed.select("hash", "bytes"), "hashes")
    total = narrow.agg(F.sum("bytes")).first()[0] or 0
    start, rest, found = 0, narrow, []
    stop = min(62, max(0, math.ceil(math.log2(max(total / max_bytes, 1)))) + SPARE_BITS)
    while True:
        cells = scratch.table(rest.groupBy(_prefix(stop).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("rows")), f"cells-{stop}")
        leaves = scratch.table(_leaves(cells, start, stop, max_bytes), f"leaves-{stop}")
        found.append((stop, leaves))
        full = cells.join(leaves, "cell", "left_anti").select("cell")
        if stop == 62 or full.isEmpty():
            break
        rest = rest.join(full, _prefix(stop) == full["cell"], "left_semi")
        start, stop = stop + 1, min(62, stop + SPARE_BITS)
    placed = hashed
    for bits, leaves in found:
        placed = placed.join(leaves.select(F.col("cell").alias(f"cell_{bits}"), F.col("depth").alias(f"depth_{bits}")),
                             _prefix(bits) == F.col(f"cell_{bits}"), "left").drop(f"cell_{bits}")
    depth = F.coalesce(*[F.col(f"depth_{bits}") for bits, _ in found])
    digits = F.lpad(F.bin("hash"), 64, "0")
    shard = F.when(depth == 0, F.lit("*")).otherwise(F.substring(digits, F.lit(1), depth))
    placed = placed.select("row", "hash", "bytes", shard.alias("shard"))
    result = lambda found: found.select("row.*", F.col("shard").alias(name))
    if full.isEmpty():
        return result(placed)
    stuck = placed.where(F.col("shard").isNull()).drop("shard")
    largest = stuck.agg(F.max("bytes")).first()[0]
    summed = prefix_sums(stuck.withColumn("tie", F.monotonically_increasing_id()), ["hash"], ["tie"], ["bytes"])
    page = F.floor(F.col("bytes_cum") / F.lit(max(max_bytes - largest, 1)))
    paged = summed.withColumn("shard", F.concat(F.substring(digits, 1, 62), F.lit("-"), page.cast("string")))
    return result(placed.where(F.col("shard").isNotNull())).union(result(paged))


def write_shards(rows: DataFrame, path: str, name: str = "shard") -> DataFrame:
    """Write ``rows`` as Parquet with one folder and file per shard of ``name``, and read them back.

    ``path`` must not exist yet. Other readers should be told that ``name`` is
    text: ``010`` and ``10`` are different shards.
    """
    rows = rows.select(*[F.col(f"`{c}`") for c in rows.columns if c != name], name)
    n = max(rows.select(name).distinct().count(), 1)  # a task for each shard
    rows.repartition(n, name).write.option("maxRecordsPerFile", 0).partitionBy(name).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
