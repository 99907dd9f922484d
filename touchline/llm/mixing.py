"""Mixing sources to target weights by pivotal rounding.

Every document starts with the same expected number of copies as its source.
Whole copies are certain; the fractions left over are rounded in pairs: mass,
measured in words, moves at random from one document to the other until one of
them is whole. That keeps the expected copies of each document and the words
of each source. Blocks of documents are settled side by side, each leaves at
most one fraction, and a tree of further levels combines those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.blocks import whole_blocks
from touchline.llm.scratch import Scratch
from touchline.llm.text import keys, mix, texts
from touchline.operators.ordered import rank_rows

BLOCK_ROWS = 1000


def with_sizes(docs: DataFrame, text_col: str = "text", name: str = "size") -> DataFrame:
    """``docs`` with the number of words of the whole text as a new last column (NULL text: 0)."""
    kept = [f for f in docs.schema.fields if f.name != name]
    schema = T.StructType([*kept, T.StructField(name, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(part.words()[2]) for part in texts(batch.column(batch.num_columns - 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))],
                                             schema.names)

    return docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(text_col).alias("_sized_text")).mapInArrow(run, schema)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """(source, source_size, n_rows, target) for ``sizes(source, size)``.

    Sources in code-point order, NULL last, take the weights in turn and share
    the total size by them. No target exceeds ``most`` times its source's size;
    the excess is shared again by weight. Only totals reach the driver.
    """
    scratch = Scratch(sizes.sparkSession, "mix-targets")
    found = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    turn = F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1
    found = rank_rows(scratch.table(found, "sources"), [F.col("source").asc_nulls_last()], name="place")
    found = scratch.table(found.select("source", "source_size", "n_rows", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("weight")), "weighted")
    cap = F.col("source_size") * most
    share, total = 0.0, found.agg(F.sum("source_size")).first()[0] or 0
    while True:
        full = F.col("weight") * share >= cap
        held, weight = found.agg(F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        new = (total - (held or 0)) / weight if weight else share
        if new <= share * (1 + 1e-12):
            break
        share = new
    return found.select("source", "source_size", "n_rows", F.least(F.col("weight") * share, cap).alias("target"))


def settle(words: np.ndarray, chance: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, int | None]:
    """Round chances to 0 or 1 in pairs; returns them and the place of the one left between, if any."""
    out, held = chance.copy(), None
    for i in range(len(out)):
        if not 0 < out[i] < 1:
            continue
        if held is None:
            held = i
            continue
        a, b = words[held], words[i]
        gain = min((1 - out[held]) * a, out[i] * b)
        loss = min(out[held] * a, (1 - out[i]) * b)
        move = gain if draws[i] * (gain + loss) < loss else -loss
        p, q = out[held] + move / a, out[i] - move / b
        p, q = (min(max(round(x) if abs(x - round(x)) < 1e-9 else x, 0), 1) for x in (p, q))
        out[held], out[i] = p, q
        held = held if 0 < p < 1 else i if 0 < q < 1 else None
    return out, held


def _settle_blocks(level: int, last: bool):
    salt = keys(level + 2, 31)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_blocks(batches):
            names = block.column_names
            draws = (mix(np.asarray(block.column("order")).view(np.uint64) + salt) >> np.uint64(11)) / float(1 << 53)
            chance, held = settle(np.asarray(block.column("words")), np.asarray(block.column("chance")), draws)
            if last and held is not None:
                chance[held], held = float(mix(np.array([int(draws[held] * (1 << 53))]))[0] / float(1 << 64) < chance[held]), None
            block = block.set_column(names.index("chance"), "chance", pa.array(chance))
            yield from block.to_batches()
    return run


def mix_sources(docs: DataFrame, source_col: str = "source", size_col: str = "size", order_col: str = "doc_id",
                weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``docs`` with source_size, target and copies: how often the mix takes each row.

    See ``source_targets`` for the targets. The words taken from a source differ
    from its target by less than one document, and no row is taken more than
    ``most`` times, rounded up. Rows without words are taken once. Draws depend
    on ``order_col`` and the size alone, so reruns agree; equal rows are
    interchangeable. Existing columns of the three names are replaced.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    docs = docs.drop("source_size", "target", "copies")
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    targets = scratch.table(source_targets(docs.select(F.col(source_col).alias("source"), size.alias("size")), weights, most),
                            "targets").withColumnRenamed("source", "of")
    biggest = targets.agg(F.max("n_rows")).first()[0] or 1
    levels = 1 + max(0, math.ceil(math.log(max(biggest / BLOCK_ROWS, 1), BLOCK_ROWS)))
    # the caller's columns travel as one, so that none can clash with those used here
    sized = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), size.cast("double").alias("words"),
                        F.xxhash64(order_col, size).alias("order"))
    expected = F.when(F.col("words") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    open_rows = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "source", "source_size", "target", F.floor(expected).cast("int").alias("copies"), "words",
        (expected - F.floor(expected)).alias("chance"), "order", F.pmod("order", F.ceil(F.col("n_rows") / BLOCK_ROWS)).alias("block"))
    settled = []
    for level in range(levels + 1):
        last = level == levels
        group = F.xxhash64("source", F.lit(level), F.floor(F.col("block") / float(BLOCK_ROWS) ** level))
        dealt = open_rows.select(group.alias("group"), *open_rows.columns)
        done = scratch.table(dealt.repartition("group").sortWithinPartitions("group", "order").mapInArrow(
            _settle_blocks(level, last), dealt.schema).drop("group"), f"level-{level}")
        whole = (F.col("chance") <= 0) | (F.col("chance") >= 1)
        settled.append(done.where(whole))
        open_rows = done.where(~whole)
    out = settled[0]
    for more in settled[1:]:
        out = out.union(more)
    return out.select("row.*", "source_size", "target", (F.col("copies") + F.col("chance")).cast("int").alias("copies"))
