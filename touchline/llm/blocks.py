"""Grouped rows as whole Arrow tables, streamed from sorted partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole blocks from batches that are sorted by their first column.

    Cheaper than one Python call per group when most groups are small.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        block = np.asarray(batch.column(0))
        cuts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(block)]
        for at, stop in zip(cuts[:-1], cuts[1:]):
            if held and held[0].column(0)[0].as_py() != block[at]:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            if stop > at:
                held.append(batch.slice(at, stop - at))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def list_values(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and the bounds of each row's list."""
    column = table.column(name).combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    bounds = np.asarray(column.offsets).astype(np.int64)
    return np.asarray(column.values)[bounds[0]:bounds[-1]], bounds - bounds[0]
