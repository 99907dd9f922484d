"""Goal probability of shots from smooth terms (a logistic additive model).

Smooth terms are cubic B-spline bases with knots at quantiles of the feature,
written as column expressions (Cox-de Boor recursion over constant knots), so
the design is computed inside whole-stage code generation. The fit is a
binomial GLM with a logit link and a tiny ridge penalty on the spline
coefficients (distance and angle are functions of each other); the intercept
is not penalised, so the mean prediction on the training shots equals the
goal rate. Spark's AIC counts parameters, not effective degrees of freedom.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bspline_basis(x: Column, knots: Sequence[float], degree: int = 3) -> list[Column]:
    """B-spline basis functions of ``x`` clamped to the knot range.

    ``knots`` are the boundary and interior knots in ascending order.
    """
    lo, hi = knots[0], knots[-1]
    t = [lo] * degree + list(knots) + [hi] * degree
    xc = F.least(F.greatest(x, F.lit(lo)), F.lit(hi))
    n0 = len(t) - 1
    last = max(i for i in range(n0) if t[i] < t[i + 1])
    basis = []
    for i in range(n0):
        if t[i] < t[i + 1]:
            cond = (xc >= t[i]) & ((xc < t[i + 1]) if i != last else (xc <= t[i + 1]))
            basis.append(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))
        else:
            basis.append(F.lit(0.0))
    for k in range(1, degree + 1):
        nxt = []
        for i in range(len(basis) - 1):
            term = F.lit(0.0)
            d1 = t[i + k] - t[i]
            d2 = t[i + k + 1] - t[i + 1]
            if d1 > 0:
                term = term + (xc - t[i]) / d1 * basis[i]
            if d2 > 0:
                term = term + (t[i + k + 1] - xc) / d2 * basis[i + 1]
            nxt.append(term)
        basis = nxt
    return basis


@dataclass
class ShotGam:
    smooth: list[str]
    linear: list[str]
    knots: dict[str, list[float]] = field(default_factory=dict)
    model: object = None
    stats: dict[str, float] = field(default_factory=dict)

    def design(self, df: DataFrame) -> DataFrame:
        cols = []
        out = df
        for f in self.smooth:
            basis = bspline_basis(F.col(f), self.knots[f])[1:]  # first dropped: the intercept spans them
            for j, b in enumerate(basis):
                name = f"_s_{f}_{j}"
                out = out.withColumn(name, b)
                cols.append(name)
        cols += [f for f in self.linear]
        return VectorAssembler(inputCols=cols, outputCol="_x").transform(out)

    def predict(self, df: DataFrame, out: str = "p_goal") -> DataFrame:
        pred = self.model.transform(self.design(df))
        return pred.withColumnRenamed("_p", out).drop("_x", *[c for c in pred.columns if c.startswith("_s_")])


def fit_shot_gam(shots: DataFrame, smooth: Sequence[str], linear: Sequence[str], label: str,
                 n_knots: int = 4, reg: float = 1e-4) -> ShotGam:
    """Fit on ``shots``; knots at evenly spaced quantiles of each smooth feature."""
    gam = ShotGam(list(smooth), list(linear))
    probs = [i / (n_knots + 1) for i in range(n_knots + 2)]
    for f in smooth:
        qs = shots.approxQuantile(f, probs, 1e-3)
        knots = sorted(set(float(q) for q in qs if q is not None))
        if len(knots) < 2:
            knots = [knots[0] if knots else 0.0, (knots[0] if knots else 0.0) + 1.0]
        gam.knots[f] = knots
    glr = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="_x", labelCol=label,
                                      predictionCol="_p", regParam=reg, maxIter=50)
    gam.model = glr.fit(gam.design(shots))
    summ = gam.model.summary
    dev, null_dev = float(summ.deviance), float(summ.nullDeviance)
    gam.stats = {"aic": float(summ.aic), "deviance": dev, "null_deviance": null_dev,
                 "log_likelihood": -dev / 2.0, "pseudo_r2": 1.0 - dev / null_dev if null_dev else 0.0}
    return gam
