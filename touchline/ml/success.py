"""The success model: probability that an action succeeds, from boosted trees.

Inputs are the base features of ``operators.features.success_model_frame``.
Category codes for action type and body part are fitted on the training rows
only; NULL and unseen names share one extra code. The trees treat those codes
as categories.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.features import BASE_CATEGORIES, BASE_NUMERIC

LABEL = "is_success"

# Names of the boosting parameters as the tuning jobs state them, and Spark's.
PARAM_NAMES = {"n_estimators": "maxIter", "learning_rate": "stepSize", "max_depth": "maxDepth",
               "subsample": "subsamplingRate"}


def category_indexers(categories: Sequence[str] = tuple(BASE_CATEGORIES)) -> list[StringIndexer]:
    """Codes 0.. in ascending order of the name; NULL and unseen names get the next code."""
    return [StringIndexer(inputCol=c, outputCol=f"{c}_code", stringOrderType="alphabetAsc",
                          handleInvalid="keep") for c in categories]


def boosting_params(params: Mapping[str, float] | None) -> dict:
    out = {}
    for k, v in (params or {}).items():
        name = PARAM_NAMES.get(k, k)
        out[name] = int(v) if name in ("maxIter", "maxDepth") else float(v)
    return out


def success_pipeline(params: Mapping[str, float] | None = None, extra_numeric: Sequence[str] = (),
                     label: str = LABEL, seed: int = 42, max_bins: int = 64) -> Pipeline:
    """Indexers, assembler and a GBT classifier; learner defaults unless ``params``."""
    idx = category_indexers()
    inputs = list(BASE_NUMERIC) + list(extra_numeric) + [f"{c}_code" for c in BASE_CATEGORIES]
    asm = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol=label, featuresCol="features", seed=seed, maxBins=max_bins,
                        **boosting_params(params))
    return Pipeline(stages=[*idx, asm, gbt])


def feature_names(extra_numeric: Sequence[str] = ()) -> list[str]:
    """Input features in assembler order (a category counts as one feature)."""
    return list(BASE_NUMERIC) + list(extra_numeric) + list(BASE_CATEGORIES)


def positive_probability(col: str = "probability"):
    return vector_to_array(F.col(col))[1]


def score(model: PipelineModel, df: DataFrame, out: str = "p_success",
          keep: Sequence[str] = ("game_id", "action_id", LABEL)) -> DataFrame:
    keep = [c for c in keep if c in df.columns]
    return model.transform(df).select(*keep, positive_probability().alias(out))


def importances(model: PipelineModel, extra_numeric: Sequence[str] = ()) -> list[tuple[str, float]]:
    """(feature, importance) pairs of the fitted trees; they sum to 1."""
    gbt = model.stages[-1]
    names = feature_names(extra_numeric)
    vec = gbt.featureImportances.toArray()
    return [(n, float(vec[i]) if i < len(vec) else 0.0) for i, n in enumerate(names)]
