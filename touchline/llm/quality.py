"""Text quality by regularised quadratic discriminant analysis.

Every document becomes a vector of transformed statistics of its whole text.
Per class, a mean and a covariance shrunk towards its diagonal are estimated
from grouped sums over all labelled rows; the score compares the two Gaussian
log densities, using Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.scratch import Scratch
from touchline.llm.text import Texts, keys, mix, texts

STATISTICS = ("log_words", "log_word_bytes", "symbols", "exclamations", "capitals", "digits", "sentence_marks",
              "line_ends", "distinct_words", "repeated_neighbours", "distinct_triples", "longest_word")

_BYTES = np.arange(256)
_CLASSES = {
    "symbols": np.isin(_BYTES, [ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]),
    "exclamations": np.isin(_BYTES, [ord("!"), ord("?")]),
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "sentence_marks": np.isin(_BYTES, [ord(c) for c in ".,;:"]),
    "line_ends": _BYTES == 10,
}


def statistics(run: Texts) -> np.ndarray:
    """A row of ``STATISTICS`` per text; shares are logarithms, so that rare marks count,
    and carry a prior, so that one mark in a short text doesn't."""
    starts, ends, bounds = run.words()
    n, size = np.diff(bounds), np.diff(run.offsets)
    out = np.zeros((len(run), len(STATISTICS)))

    def per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[at])

    words = np.maximum(n, 1)
    out[:, 0] = np.log1p(n)
    out[:, 1] = np.log1p(per_text(ends - starts, bounds) / words)
    for i, table in enumerate(_CLASSES.values()):
        out[:, 2 + i] = np.log((per_text(table[run.data], run.offsets) + 1) / (size + 200))
    word = run.span_hashes(starts, ends)
    same = np.zeros(len(word), bool)
    same[1:] = word[1:] == word[:-1]
    same[bounds[:-1][n > 0]] = False
    a, b = keys(2, 7)
    triple = mix(word[:-2] + word[1:-1] * a + word[2:] * b) if len(word) > 2 else word[:0]
    for i in np.flatnonzero(n).tolist():
        at, stop = bounds[i], bounds[i + 1]
        out[i, 8] = np.log((len(np.unique(word[at:stop])) + 20) / (n[i] + 20))
        if n[i] > 2:
            out[i, 10] = np.log((len(np.unique(triple[at:stop - 2])) + 20) / (n[i] + 18))
        out[i, 11] = np.log((ends[at:stop] - starts[at:stop]).max())
    out[:, 9] = np.log((per_text(same, bounds) + 1) / (n + 40))
    return out


@dataclass
class Discriminant:
    """Two Gaussians with their log priors and normalisers."""

    means: np.ndarray
    inverse_factors: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of class 1, from the difference of the log densities."""
        log_density = [c - 0.5 * np.square((x - m) @ f.T).sum(1)
                       for m, f, c in zip(self.means, self.inverse_factors, self.constants)]
        return 1 / (1 + np.exp(-np.clip(log_density[1] - log_density[0], -30, 30)))


def fit_moments(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = 0.05) -> Discriminant:
    """The discriminant from each class's row count, feature sums and sums of products.

    A class without rows takes the moments of all rows.
    """
    means, factors, constants = [], [], []
    for k in (0, 1):
        n, s, p = (counts[k], sums[k], products[k]) if counts[k] else (counts.sum(), sums.sum(0), products.sum(0))
        n = max(n, 1)
        mean = s / n
        cov = p / n - np.outer(mean, mean)
        diagonal = np.maximum(np.diag(cov), 0) + 1e-3
        cov = (1 - shrinkage) * cov + np.diag(shrinkage * diagonal + 1e-3)
        factor = np.linalg.cholesky(cov)
        means.append(mean)
        factors.append(np.linalg.inv(factor))
        constants.append(np.log((counts[k] + 1) / (counts.sum() + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(constants))


def _statistics_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in texts(batch.column(1)):
            found = pa.FixedSizeListArray.from_arrays(pa.array(statistics(part).reshape(-1)), len(STATISTICS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, len(part)), found.cast(pa.list_(pa.float64()))], ["id", "x"])


def fit_discriminant(labelled: DataFrame) -> Discriminant:
    """The discriminant from ``labelled(x array<double>, label)``; only grouped sums reach the driver."""
    d = len(STATISTICS)
    terms = F.concat(F.array(F.lit(1.0)), "x", F.flatten(F.transform("x", lambda a: F.transform("x", lambda b: a * b))))
    sums = (labelled.where("label IN (0, 1)").select("label", F.posexplode(terms).alias("at", "value"))
            .groupBy("label", "at").agg(F.sum("value").alias("value")).collect())
    table = np.zeros((2, 1 + d + d * d))
    for row in sums:
        table[int(row["label"]), row["at"]] = row["value"]
    return fit_moments(table[:, 0], table[:, 1:1 + d], table[:, 1 + d:].reshape(2, d, d))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """(id, score) per row of ``docs``: the chance that ``labels`` would mark the text 1.

    ``labels(id, label)`` are the rows to learn from; labels other than 0 and 1
    and ids without a document teach nothing, and of several labels for one id
    the highest counts. NULL and empty texts get the score of a text without
    words. Without any usable label every score is 0.5. Documents with the same
    text get the same score; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    measured = scratch.table(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _statistics_rows, T.StructType([T.StructField("id", docs.schema[id_col].dataType),
                                        T.StructField("x", T.ArrayType(T.DoubleType()))])), "statistics")
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    model = fit_discriminant(measured.join(known, "id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch.column(1).flatten()).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["id", "score"])

    return measured.mapInArrow(run, T.StructType([measured.schema["id"], T.StructField("score", T.DoubleType())]))
