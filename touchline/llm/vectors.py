"""Near-duplicate vectors by collision-counting projections.

Vectors at an angle below the limit stay close on every one-dimensional
projection. The operator projects all vectors onto many random directions and
uses them twice:

- Groups of projections cut the space into cells, several times over. Their
  number follows the row count, so cells stay small, and the number of
  repetitions follows from the wanted recall, which is the same at every size.
- Within a cell the rows are sorted by one projection. For each vector, only
  those inside a window centred on it are considered; windows on further
  projections are counted per pair, and pairs with enough collisions are
  verified by their cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.blocks import list_values, whole_blocks
from touchline.llm.components import components
from touchline.llm.scratch import Scratch
from touchline.llm.text import keys, mix

RECALL = 0.999
CELL_ROWS, BLOCK_ROWS = 256, 1500
COUNTED, WINDOW_SIGMAS, LEAD_SIGMAS = 24, 2.0, 5.0


def _normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2))


def same_cell_chance(distance: float, width: float) -> float:
    """Chance that two points at ``distance`` share a randomly placed cell of ``width`` on one projection."""
    r = width / distance
    return 1 - 2 * _normal_cdf(-r) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def enough_collisions(miss: float = 1e-6) -> int:
    """The smallest collision count that a pair at the limit reaches but for a chance of ``miss``."""
    p, below = 1 - 2 * _normal_cdf(-WINDOW_SIGMAS), 0.0
    for count in range(COUNTED + 1):
        below += math.comb(COUNTED, count) * p ** count * (1 - p) ** (COUNTED - count)
        if below > miss:
            return count
    return COUNTED


def _unit(values: np.ndarray, n: int) -> np.ndarray:
    x = values.reshape(n, -1).astype(np.float64)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _directions(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).standard_normal((size, count))


def _cells(per_cell: int, repeats: int, width: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bounds = list_values(pa.Table.from_batches([batch]), "vector")
            sizes, cells = np.diff(bounds), np.zeros((len(batch), repeats), np.uint64)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                x = _unit(np.concatenate([values[bounds[i]:bounds[i + 1]] for i in rows]), len(rows))
                start = np.random.default_rng([17, size]).uniform(0, width, per_cell * repeats)
                step = np.floor((x @ _directions(size, per_cell * repeats, 13) + start) / width).astype(np.int64)
                spread = step.view(np.uint64).reshape(len(rows), repeats, per_cell) * keys(per_cell, 19)
                cells[rows] = mix(spread.sum(2, dtype=np.uint64) + np.uint64(size))
            lists = pa.ListArray.from_arrays(pa.array((np.arange(len(batch) + 1) * repeats).astype(np.int32)),
                                             pa.array((cells >> np.uint64(32)).astype(np.uint32).view(np.int32).reshape(-1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "cells"])
    return run


def verified_pairs(x: np.ndarray, side: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of the unit vectors ``x`` with at least that cosine.

    With two different values in ``side`` only pairs across them are returned.
    """
    distance = math.sqrt(2 - 2 * cosine)
    seen = x @ _directions(x.shape[1], COUNTED, 23)
    order = np.argsort(seen[:, 0], kind="stable")
    x, seen, side = x[order], seen[order].astype(np.float32), side[order]
    lead, across, least = seen[:, 0], side.min() != side.max(), enough_collisions()
    left, right = [], []
    for at in range(0, len(x), 256):
        stop = min(at + 256, len(x))
        end = int(np.searchsorted(lead, lead[stop - 1] + LEAD_SIGMAS * distance, side="right"))
        count = np.zeros((stop - at, end - at), np.uint8)
        for j in range(COUNTED):
            count += np.abs(seen[at:stop, j, None] - seen[None, at:end, j]) <= WINDOW_SIGMAS * distance
        a, b = np.nonzero(count >= least)
        later = b > a
        a, b = a[later] + at, b[later] + at
        if across:
            a, b = a[side[a] != side[b]], b[side[a] != side[b]]
        for i in range(0, len(a), 1 << 16):
            near = np.einsum("ij,ij->i", x[a[i:i + (1 << 16)]], x[b[i:i + (1 << 16)]]) >= cosine
            left.append(order[a[i:i + (1 << 16)][near]])
            right.append(order[b[i:i + (1 << 16)][near]])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _count_links(repeats: int, cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_blocks(batches):
            n, turn = len(block), block.column("turn")[0].as_py()
            x, cells = _unit(list_values(block, "vector")[0], n), list_values(block, "cells")[0].reshape(n, repeats)
            a, b = verified_pairs(x, np.asarray(block.column("part")), cosine)
            met = np.zeros(len(a), bool)  # a pair counts in the first repetition that brings it together
            for t in range(turn):
                met |= cells[a, t] == cells[b, t]
            a, b = a[~met], b[~met]
            if not len(a):
                continue
            node, weight = np.asarray(block.column("node")), np.asarray(block.column("copies")).astype(np.float64)
            links = (np.bincount(a, weight[b], n) + np.bincount(b, weight[a], n)).astype(np.int64)
            label, old = node.copy(), None
            while old is None or (label != old).any():
                old = label.copy()
                np.minimum.at(label, a, old[b])
                np.minimum.at(label, b, old[a])
            rows = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(node[rows]), pa.array(label[rows]), pa.array(links[rows])],
                                             ["node", "label", "links"])
    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = 0.95) -> DataFrame:
    """One row per row of ``vectors``: id, n_links, component_id and kept.

    Two vectors of equal length link at a cosine of at least ``cosine``;
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the row that carries it. Equal vectors are compared once and counted as
    often as they occur. Vectors that are NULL, empty or zero, or hold a NULL or
    non-finite number, link with nothing, nor do rows without an id. No pair
    below the limit is linked; one exactly at it is found with a chance of
    ``RECALL``, closer ones with more.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    v = F.col("vector")
    finite = F.forall(v, lambda a: a.isNotNull() & ~F.isnan(a) & (F.abs(a) < float("inf"))) & F.exists(v, lambda a: a != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    usable = F.coalesce(finite & F.col("id").isNotNull(), F.lit(False))
    rows = rows.select("id", F.when(usable, v).alias("vector"))
    rows = rows.select("id", "vector", F.when(v.isNotNull(), F.xxhash64("vector")).alias("key_a"),
                       F.when(v.isNotNull(), F.xxhash64(F.lit(1), "vector")).alias("key_b"))
    nodes = scratch.table(rows.where("vector IS NOT NULL").groupBy("key_a", "key_b").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "nodes")

    distance = math.sqrt(2 - 2 * cosine)
    width = 4 * distance
    near, far = same_cell_chance(distance, width), same_cell_chance(math.sqrt(2), width)
    per_cell = max(1, math.ceil(math.log(max(nodes.count(), 1) / CELL_ROWS) / -math.log(far)))
    repeats = math.ceil(math.log(1 - RECALL) / math.log(1 - near ** per_cell))

    placed = scratch.table(nodes.select("node", "copies", "vector").mapInArrow(
        _cells(per_cell, repeats, width),
        f"node long, copies long, vector {nodes.schema['vector'].dataType.simpleString()}, cells array<int>"), "placed")
    sizes = (placed.select(F.posexplode("cells").alias("turn", "cell")).groupBy("turn", "cell").agg(F.count("*").alias("n"))
             .where("n > 1").select("turn", "cell", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.xxhash64(
        "turn", "cell", F.least(j, "part"), F.greatest(j, "part")))
    dealt = (placed.select("*", F.posexplode("cells").alias("turn", "cell")).join(sizes, ["turn", "cell"])
             .withColumn("part", part).select(F.explode(met).alias("block"), "turn", "part", "node", "copies", "vector", "cells"))
    found = scratch.table(dealt.repartition("block").sortWithinPartitions("block").mapInArrow(
        _count_links(repeats, cosine), "node long, label long, links long"), "links")

    joined = components(found.select(F.col("node").alias("a"), F.col("label").alias("b")), scratch)
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    result = (nodes.drop("vector").join(linked, "node", "left").join(joined.withColumnRenamed("id", "node"), "node", "left")
              .select("key_a", "key_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    out = rows.drop("vector").join(result, ["key_a", "key_b"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
