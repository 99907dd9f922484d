"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are first placed on a fixed-point grid, so the sums behind means and
covariances are whole numbers and come out the same however the rows are
dealt. The covariance is split into its components by spectral divide and
conquer on the driver; its size depends on the vectors' length alone. The
small whitening matrix is then broadcast and applied to every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.spectral import EPS, eigenvectors

GRID = 64
LARGEST = 2.0 ** 40  # grid steps; vectors with larger entries count as not finite


@dataclass
class Whitening:
    """A fitted whitening. ``matrix`` has one column per component, already divided by its deviation."""

    n: int
    centre: np.ndarray  # whole grid steps nearest to the mean
    rest: np.ndarray  # n times what the mean is away from there
    matrix: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, grid: np.ndarray) -> np.ndarray:
        return (grid - self.centre - self.rest / max(self.n, 1)) @ self.matrix

    def deviations(self, grid: np.ndarray) -> list[int]:
        """The exact sum over dimensions of (n * x - S) ** 2 for each row, S being the sum of all rows."""
        steps, rest = (grid - self.centre).astype(np.int64), self.rest.astype(np.int64)
        if len(steps) and max(np.abs(steps).max(), np.abs(rest).max()) ** 2.0 * len(rest) >= 2 ** 62:
            steps, rest = steps.astype(object), rest.astype(object)
        squares, products, last = (steps * steps).sum(1).tolist(), (steps * rest).sum(1).tolist(), int((rest * rest).sum())
        return [self.n * (self.n * a - 2 * b) + last for a, b in zip(squares, products)]


def _on_grid(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable rows of a list column, and their vectors in whole grid steps."""
    bounds = np.asarray(column.offsets).astype(np.int64)
    values = column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.flatnonzero((np.diff(bounds) == size) & np.asarray(column.is_valid()))
    grid = np.floor(GRID * values[bounds[rows, None] + np.arange(size)])
    good = (np.abs(grid) < LARGEST).all(1)
    return rows[good], grid[good]


def _moments(vectors: DataFrame, size: int, view: Callable[[np.ndarray], np.ndarray], width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, sums and sums of products of the ``width`` columns that ``view`` makes of the grid vectors.

    Each task sends one number per pair of columns.
    """
    upper = np.triu_indices(width + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            seen = view(_on_grid(batch.column(0), size)[1])
            seen = np.concatenate([np.ones((len(seen), 1)), seen], axis=1)
            total += seen.T @ seen
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "value"])

    found = vectors.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((width + 1, width + 1))
    cells = found["cell"].to_numpy(np.int64)
    total[upper[0][cells], upper[1][cells]] = total[upper[1][cells], upper[0][cells]] = found["value"].to_numpy()
    return int(total[0, 0]), total[0, 1:], total[1:, 1:]


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 32) -> Whitening:
    """The leading ``components`` of all usable vectors, each scaled to variance 1.

    Usable are vectors of the most frequent length (the longest of several)
    without NULL or non-finite entries. Components without variance are left
    out, so equal vectors, a single one or none give no component. Three passes
    over the vectors give their mean, the covariance around it, and the
    covariance of the whitened vectors, whose largest difference from the
    identity is ``identity_error``.
    """
    vectors = vectors.select(F.col(vector_col).alias("vector"))
    lengths = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count()
    common = lengths.orderBy(F.col("count").desc(), F.col("size").desc()).first()
    size = common["size"] if common else 0
    n, sums, _ = _moments(vectors, size, lambda grid: grid, size)
    centre = np.round(sums / max(n, 1))
    rest = sums - n * centre
    _, _, products = _moments(vectors, size, lambda grid: grid - centre, size)
    covariance = products / max(n, 1) - np.outer(rest, rest) / max(n, 1) ** 2
    values, axes = eigenvectors(covariance) if n else (np.zeros(0), np.zeros((size, 0)))
    kept = int((values[:components] > 8 * size * EPS * max(values.sum(), 0)).sum())
    model = Whitening(n, centre, rest, axes[:, :kept] / np.sqrt(values[:kept]), values[:kept] / max(values.sum(), EPS))
    if not kept:
        return model
    _, sums, products = _moments(vectors, size, model.apply, kept)
    error = products / n - np.outer(sums, sums) / n ** 2 - np.eye(kept)
    return replace(model, identity_error=float(np.abs(error).max()))


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """The usable rows of ``vectors`` with their whitened vector and its deviation as last columns.

    ``whitened`` holds one double per component. ``deviation`` is the exact
    distance from the mean, squared, in grid steps times the number of fitted
    vectors. Existing columns of the two names are replaced, all others kept.
    """
    kept = [f for f in vectors.schema.fields if f.name not in ("deviation", "whitened")]
    schema = T.StructType([*kept, T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    held, width = vectors.sparkSession.sparkContext.broadcast(model), model.matrix.shape[1]
    place = [f.name for f in kept].index(vector_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, grid = _on_grid(batch.column(place), len(held.value.centre))
            deviations = pa.array([Decimal(d) for d in held.value.deviations(grid)], pa.decimal128(38, 0))
            whitened = pa.ListArray.from_arrays(pa.array((np.arange(len(rows) + 1) * width).astype(np.int32)),
                                                pa.array(held.value.apply(grid).reshape(-1)))
            taken = [column.take(pa.array(rows)) for column in batch.columns]
            yield pa.RecordBatch.from_arrays([*taken, deviations, whitened], schema.names)

    return vectors.select(*[F.col(f"`{f.name}`") for f in kept]).mapInArrow(run, schema)
