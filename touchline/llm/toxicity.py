"""Toxicity by non-negative positive-unlabelled learning.

Confirmed toxic texts are the positives; all other training text counts as
unlabelled, whatever its label says. A linear model over words and word
beginnings minimises the class-prior-corrected risk: the share of toxic texts
hidden in the unlabelled ones is subtracted from their loss, and the remainder
is kept from falling below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.blocks import list_values
from touchline.llm.scratch import Scratch
from touchline.llm.text import Texts, mix, texts
from touchline.operators.splits import sample_exact

PREFIXES = (4, 5, 6)
TOXIC_FROM = 0.3  # documents with this score or more count as toxic


def text_features(run: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words and word beginnings of each text as hashes, with bounds."""
    starts, ends, bounds = run.words()
    kinds = [run.span_hashes(starts, ends)]
    kinds += [mix(run.span_hashes(starts, np.minimum(ends, starts + n)) + np.uint64(n)) for n in PREFIXES]
    table = np.stack(kinds, 1)
    found = [np.unique(table[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return np.concatenate(found), np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)


@dataclass
class ToxicityModel:
    """Weights of the chosen features, sorted by hash."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, run: Texts) -> np.ndarray:
        found, bounds = text_features(run)
        if not len(self.features):
            return np.full(len(run), 1 / (1 + np.exp(-self.bias)))
        at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        sums = np.concatenate([[0], np.cumsum(np.where(self.features[at] == found, self.weights[at], 0.0))])
        return 1 / (1 + np.exp(-np.clip(np.diff(sums[bounds]) + self.bias, -30, 30)))


def fit_nnpu(rows: list[np.ndarray], positive: np.ndarray, unlabelled: np.ndarray, n_features: int, prior: float,
             steps: int = 400, rate: float = 0.05, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled logistic risk.

    ``rows`` holds the feature numbers of each text. With loss l and prior p
    the risk is p * mean l(positive as toxic) + max(0, mean l(unlabelled as
    clean) - p * mean l(positive as clean)). While the second part is negative
    its gradient is followed backwards, which undoes the overfitting.
    """
    flat = np.concatenate(rows) if len(rows) else np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    n_pos, n_unl = max(positive.sum(), 1), max(unlabelled.sum(), 1)
    w, first, second = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        z = np.bincount(owner, w[flat], len(rows)) + w[-1]
        chance = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z)
        slack = (as_clean * unlabelled).sum() / n_unl - prior * (as_clean * positive).sum() / n_pos
        clean = chance * (unlabelled / n_unl - prior * positive / n_pos)
        toxic = (chance - 1) * positive * prior / n_pos
        push = toxic + clean if slack >= 0 else -clean
        grad = np.append(np.bincount(flat, push[owner], n_features), push.sum()) + penalty * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad * grad
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def _features_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in texts(batch.column(2)):
            found, bounds = text_features(part)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(part.first, len(part)), batch.column(1).slice(part.first, len(part)),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(found.view(np.int64)))],
                ["positive", "unlabelled", "features"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_positive: int = 4000, max_unlabelled: int = 8000, min_texts: int = 3) -> ToxicityModel:
    """Fit on at most ``max_positive`` toxic and ``max_unlabelled`` unlabelled rows of ``labels``.

    Both samples are taken in the order of a hash of the id, so that reruns
    agree. The class prior is the share of toxic rows among all of ``labels``.
    Features are all words and beginnings that occur in ``min_texts`` toxic texts
    and clearly more often there than elsewhere. Without a toxic row the model
    scores near 0.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    toxic = F.coalesce((F.col(label_col) == 1).cast("int"), F.lit(0))
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(toxic).alias("toxic"))
    known = scratch.table(known, "labels")
    total, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = (n_toxic + 0.5) / (total + 1)
    chosen = (sample_exact(known.where("toxic = 1"), ["id"], max_positive).select("id", F.lit(1).alias("p"), F.lit(0).alias("u"))
              .union(sample_exact(known, ["id"], max_unlabelled).select("id", F.lit(0), F.lit(1)))
              .groupBy("id").agg(F.max("p").alias("positive"), F.max("u").alias("unlabelled")))
    # at most max_positive + max_unlabelled rows of three numbers are broadcast
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    rows = scratch.table(sample.select("positive", "unlabelled", "text").mapInArrow(
        _features_rows, "positive int, unlabelled int, features array<long>"), "sample")
    in_toxic = (F.col("p") - F.sqrt("p")) / max(min(n_toxic, max_positive), 1)
    lift = in_toxic / ((F.col("u") + 1) / max(min(total, max_unlabelled), 1))
    best = (rows.select("positive", "unlabelled", F.explode("features").alias("feature")).groupBy("feature")
            .agg(F.sum("positive").alias("p"), F.sum("unlabelled").alias("u")).where((F.col("p") >= min_texts) & (lift >= 2)).select("feature"))
    features = np.sort(best.toPandas()["feature"].to_numpy(np.int64).view(np.uint64))  # no more than the toxic sample's words
    held = docs.sparkSession.sparkContext.broadcast(features)

    def known_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bounds = list_values(pa.Table.from_batches([batch]), "features")
            at = np.searchsorted(held.value, values.view(np.uint64))
            good = np.append(held.value, np.uint64(0))[at] == values.view(np.uint64)
            bounds = np.concatenate([[0], np.cumsum(good & (at < len(held.value)))])[bounds]
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(at[good & (at < len(held.value))]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["positive", "unlabelled", "features"])

    taught = rows.mapInArrow(known_features, rows.schema).collect()
    found = [np.array(r["features"], np.int64) for r in taught]
    weights, bias = fit_nnpu(found, np.array([r["positive"] for r in taught], float),
                             np.array([r["unlabelled"] for r in taught], float), len(features), prior)
    return ToxicityModel(features, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the chance that the whole text is toxic as a new last column ``name``.

    NULL and empty texts get the score of a text without words. The rows and
    all other columns are kept, an existing column ``name`` is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name != name]
    schema = T.StructType([*kept, T.StructField(name, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            scores = np.concatenate([np.zeros(0), *(model.score(part) for part in texts(column))])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], schema.names)

    return docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(text_col).alias("_scored_text")).mapInArrow(run, schema)
