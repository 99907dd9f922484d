"""An interpretable additive model of success probability.

logit(p) = intercept + sum of one shape function per feature + a few pair terms.

Each numeric feature is cut into at most ``max_bins`` quantile bins, each
category gets its own bin, and a shape function is one weight per bin. Pair
terms are weights per cell of a coarse grid of two features. Weights are
fitted jointly by L2-regularised logistic regression on one-hot bins, by
Newton's method; pairs
are chosen after a main-effects fit by how much residual each pair's cells
explain (the sum over cells of residual_sum^2 / cell_count). Finally every
term is centred to mean 0 over the training rows (the intercept absorbs the
means), and a term's importance is its mean absolute centred contribution.

This keeps the model form of an explainable boosting machine with a
different fitter: ridge shrinkage instead of boosting rounds.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer, QuantileDiscretizer, StringIndexer, StringIndexerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _bin(f: str) -> str:
    return f"_bin_{f}"


def _doubles(values: Sequence[float]) -> Column:
    """An array literal, parsed at once: a call for each of many values takes longer than the query."""
    return F.expr(f"array({', '.join(f'{float(v)!r}D' for v in values)})")


def pair_name(a: str, b: str) -> str:
    return f"{a} x {b}"


@dataclass
class AdditiveModel:
    numeric: list[str]
    categorical: list[str]
    splits: dict[str, list[float]]
    labels: dict[str, list[str]]
    n_bins: dict[str, int]
    pair_bins: int
    pairs: list[list[str]] = field(default_factory=list)
    weights: dict[str, list[float]] = field(default_factory=dict)
    intercept: float = 0.0
    importance: dict[str, float] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        return list(self.numeric) + list(self.categorical)

    @property
    def terms(self) -> list[str]:
        return self.features + [pair_name(a, b) for a, b in self.pairs]

    def with_bins(self, df: DataFrame) -> DataFrame:
        """Add integer bin columns for every feature (NaN, NULL and unseen
        categories get the last bin of their feature)."""
        out = df
        if self.numeric:
            buck = Bucketizer(splitsArray=[self.splits[f] for f in self.numeric], inputCols=self.numeric,
                              outputCols=[_bin(f) + "_d" for f in self.numeric], handleInvalid="keep")
            out = buck.transform(out)
            for f in self.numeric:
                out = out.withColumn(_bin(f), F.col(_bin(f) + "_d").cast("int")).drop(_bin(f) + "_d")
        if self.categorical:
            idx = StringIndexerModel.from_arrays_of_labels(
                [self.labels[f] for f in self.categorical], inputCols=self.categorical,
                outputCols=[_bin(f) + "_d" for f in self.categorical], handleInvalid="keep")
            out = idx.transform(out)
            for f in self.categorical:  # an unseen name gets the code after the longest list of names
                code = F.least(F.col(_bin(f) + "_d"), F.lit(len(self.labels[f])))
                out = out.withColumn(_bin(f), code.cast("int")).drop(_bin(f) + "_d")
        return out

    def coarse(self, f: str) -> Column:
        return F.expr(f"cast(least(floor(`{_bin(f)}` * {self.pair_bins} / {self.n_bins[f]}), {self.pair_bins - 1}) as int)")

    def cell(self, a: str, b: str) -> Column:
        return self.coarse(a) * self.pair_bins + self.coarse(b)

    def term_bin(self, term: str) -> Column:
        if " x " in term:
            a, b = term.split(" x ")
            return self.cell(a, b)
        return F.col(_bin(term))

    def contributions(self, df: DataFrame, prefix: str = "term_") -> DataFrame:
        """Add one contribution column per term, ``logit`` and ``p``."""
        out = self.with_bins(df)
        cols = []
        for t in self.terms:
            w = self.weights[t]
            b = self.term_bin(t)
            c = F.when((b >= 0) & (b < len(w)), F.element_at(_doubles(w), b + 1)).otherwise(F.lit(0.0))
            name = prefix + t.replace(" ", "_")
            out = out.withColumn(name, c)
            cols.append(F.col(name))
        logit = F.lit(self.intercept)
        for c in cols:
            logit = logit + c
        out = out.withColumn("logit", logit)
        return out.withColumn("p", 1.0 / (1.0 + F.exp(-F.col("logit")))).drop(*[_bin(f) for f in self.features])

    def shape_table(self, spark: SparkSession) -> DataFrame:
        rows = [(t, i, float(w)) for t in self.terms for i, w in enumerate(self.weights[t])]
        return spark.createDataFrame(rows, "term string, bin int, weight double")

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(doc: str) -> "AdditiveModel":
        return AdditiveModel(**json.loads(doc))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "AdditiveModel":
        return AdditiveModel.from_json(spark.read.text(path).first()[0])


def _sums(bins: list[str], sizes: list[int], label: str, intercept: float, weights: np.ndarray):
    """A function for ``mapInArrow``: each partition's row count, loss, gradient and curvature as one row of doubles."""
    starts = np.concatenate([[0], np.cumsum(sizes)])
    pairs = list(itertools.combinations(range(len(bins)), 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, gradient, curvature = np.zeros(3), np.zeros(starts[-1]), np.zeros((starts[-1], starts[-1]))
        for batch in batches:
            y = batch.column(label).to_numpy(zero_copy_only=False).astype(float)
            rows = [batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in bins]
            logit = intercept + sum(weights[start + r] for start, r in zip(starts, rows))
            p = 1 / (1 + np.exp(-np.clip(logit, -500, 500)))
            w = p * (1 - p)
            total += len(y), np.sum(np.logaddexp(0, logit) - y * logit), np.sum(p - y)
            for k, r in enumerate(rows):
                part = slice(starts[k], starts[k + 1])
                gradient[part] += np.bincount(r, p - y, sizes[k])
                curvature[range(*part.indices(starts[-1])), range(*part.indices(starts[-1]))] += np.bincount(r, w, sizes[k])
            for i, j in pairs:
                cells = np.bincount(rows[i] * sizes[j] + rows[j], w, sizes[i] * sizes[j])
                curvature[starts[i]:starts[i + 1], starts[j]:starts[j + 1]] += cells.reshape(sizes[i], sizes[j])
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([total, gradient, curvature.ravel()]).tobytes()])], ["sums"])

    return run


def _fit_bins(df: DataFrame, bins: list[str], sizes: list[int], label: str, reg: float,
              max_steps: int = 50, tol: float = 1e-10) -> tuple[float, list[list[float]]]:
    """Intercept and one weight per bin of the L2-regularised logistic regression on one-hot ``bins``.

    Newton's method: a handful of passes over the rows, whose sums have a size
    that depends on the number of bins alone. A step that doesn't lower the
    loss is halved.
    """
    n, positive = df.agg(F.count(F.lit(1)), F.sum(label)).first()
    size = sum(sizes)
    split = lambda w: [part.tolist() for part in np.split(w, np.cumsum(sizes)[:-1])]
    if not n or positive in (0, n):  # one class: its probability is 1 whatever the features
        return (math.inf if n and positive else -math.inf), split(np.zeros(size))
    at, step, best = np.concatenate([[math.log(positive / (n - positive))], np.zeros(size)]), np.zeros(size + 1), math.inf
    # every partition gives a matrix, so a small sample has few
    few = df.select(label, *bins).coalesce(min(n // 50_000 + 1, 2 * df.sparkSession.sparkContext.defaultParallelism))
    for _ in range(max_steps):
        parts = few.mapInArrow(_sums(bins, sizes, label, at[0], at[1:]), "sums binary").rdd
        sums = parts.map(lambda r: np.frombuffer(r[0])).treeReduce(np.add) / n
        loss = sums[1] + reg / 2 * at[1:] @ at[1:]
        if loss > best + 1e-14:
            step = step / 2
            at = at - step
            continue
        upper = sums[3 + size:].reshape(size, size)
        full = np.zeros((size + 1, size + 1))
        full[1:, 1:] = upper + np.triu(upper, 1).T + reg * np.eye(size)
        full[0, 1:] = full[1:, 0] = np.diag(upper)
        full[0, 0] = np.diag(upper)[:sizes[0]].sum()
        gradient = np.concatenate([sums[2:3], sums[3:3 + size] + reg * at[1:]])
        step, best = -np.linalg.solve(full, gradient), loss
        if -gradient @ step < tol:  # twice the loss that is left to gain
            break
        at = at + step
    return float(at[0]), split(at[1:])


def fit_additive(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str], label: str,
                 max_bins: int = 32, n_pairs: int = 5, pair_bins: int = 8, reg: float = 1e-4) -> AdditiveModel:
    """Fit the additive model on ``train`` (one row per example)."""
    numeric, categorical = list(numeric), list(categorical)
    qd = QuantileDiscretizer(numBuckets=max_bins, inputCols=numeric, outputCols=[_bin(f) + "_q" for f in numeric],
                             relativeError=1e-3, handleInvalid="keep").fit(train)
    splits = {f: [float(x) for x in s] for f, s in zip(numeric, qd.getSplitsArray())}
    si = StringIndexer(inputCols=categorical, outputCols=[_bin(f) + "_s" for f in categorical],
                       stringOrderType="alphabetAsc", handleInvalid="keep").fit(train)
    labels = {f: list(lab) for f, lab in zip(categorical, si.labelsArray)}
    n_bins = {f: len(splits[f]) for f in numeric}  # len(splits) - 1 bins, plus one for NaN
    n_bins.update({f: len(labels[f]) + 1 for f in categorical})
    model = AdditiveModel(numeric, categorical, splits, labels, n_bins, pair_bins)

    binned = model.with_bins(train).select(label, *[_bin(f) for f in model.features]).persist()
    main_cols = [_bin(f) for f in model.features]
    main_sizes = [n_bins[f] for f in model.features]
    start, main = _fit_bins(binned, main_cols, main_sizes, label, reg)

    # residual structure of every pair of features on a coarse grid
    logit = sum((F.element_at(_doubles(w), F.col(c) + 1) for c, w in zip(main_cols, main)), F.lit(start))
    resid = binned.select(*main_cols, (F.col(label) - 1.0 / (1.0 + F.exp(-logit))).alias("_r"))
    cand = list(itertools.combinations(model.features, 2))
    resid = resid.select("_r", *[model.coarse(f).alias(f"_c{i}") for i, f in enumerate(model.features)])
    cells = F.expr("explode(array(" + ", ".join(
        f"named_struct('k', {k}, 'c', _c{i} * {pair_bins} + _c{j})"
        for k, (i, j) in enumerate(itertools.combinations(range(len(model.features)), 2))) + "))")
    strength = (resid.select(cells.alias("_p"), "_r").groupBy("_p.k", "_p.c")
                .agg(F.sum("_r").alias("s"), F.count(F.lit(1)).alias("n"))
                .groupBy("k").agg(F.sum(F.col("s") * F.col("s") / F.col("n")).alias("score")).collect())
    ranked = sorted(strength, key=lambda r: (-r["score"], pair_name(*cand[r["k"]])))
    model.pairs = [list(cand[r["k"]]) for r in ranked[:n_pairs]]

    with_pairs = binned
    pair_cols = []
    for a, b in model.pairs:
        c = "_cell_" + a + "__" + b
        with_pairs = with_pairs.withColumn(c, model.cell(a, b))
        pair_cols.append(c)
    start, weights = _fit_bins(with_pairs, main_cols + pair_cols, main_sizes + [pair_bins * pair_bins] * len(pair_cols), label, reg)
    raw = dict(zip(model.terms, weights))

    # centre each term over the training rows
    counts = F.explode(F.array(*[F.struct(F.lit(i).alias("k"), model.term_bin(t).alias("b"))
                                 for i, t in enumerate(model.terms)]))
    tallies = binned.select(counts.alias("_t")).groupBy("_t.k", "_t.b").count().collect()
    n = binned.count()
    per_term: dict[int, dict[int, int]] = {}
    for r in tallies:
        per_term.setdefault(r["k"], {})[r["b"]] = r["count"]
    intercept = start
    for i, t in enumerate(model.terms):
        w = raw[t]
        cnt = per_term.get(i, {})
        mean = sum(w[b] * c for b, c in cnt.items() if 0 <= b < len(w)) / n if n else 0.0
        model.weights[t] = [x - mean for x in w]
        intercept += mean
        model.importance[t] = (sum(abs(model.weights[t][b]) * c for b, c in cnt.items() if 0 <= b < len(w)) / n
                               if n else 0.0)
    model.intercept = intercept
    binned.unpersist()
    return model
