"""Evaluation jobs, applied to the provider's xG against shot outcomes.

The rows are distinct shots (types 11-13) with a result and a usable xG; the
prediction is p = xg and the label y = 1 for a goal. Each job reports one row
per shot type plus one row (type_id NULL) over all shots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.vocab import SHOT_TYPES
from touchline.operators import features as feat
from touchline.operators import metrics
from touchline.sources import tables as T


def scored_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    usable = (F.col("type_id").isin(*SHOT_TYPES) & F.col("result_id").isNotNull()
              & F.col("xg").isNotNull() & ~F.isnan("xg"))
    shots = T.read_actions(spark, data_dir, by_game=False, where=usable)
    return shots.select("type_id", F.col("xg").alias("p"), feat.binary_outcome().alias("y"))


SCORED_SHOTS_SQL = """WITH sh AS (
  SELECT type_id, xg AS p, CASE WHEN result_id = 1 THEN 1 ELSE 0 END AS y FROM (
    SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY game_id, action_id ORDER BY game_id) = 1)
  WHERE type_id IN (11, 12, 13) AND result_id IS NOT NULL AND xg IS NOT NULL AND NOT isnan(xg)
),
grp AS (SELECT type_id, p, y FROM sh UNION ALL SELECT NULL AS type_id, p, y FROM sh)"""


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    s = metrics.summary_metrics(scored_shots(spark, data_dir), group_cols=["type_id"], with_total=True)
    return s.select("type_id", "n", "brier")


BRIER_SCORE_SQL = SCORED_SHOTS_SQL + """
SELECT type_id, count(*) AS n, avg((p - y) * (p - y)) AS brier FROM grp GROUP BY type_id"""


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    s = metrics.summary_metrics(scored_shots(spark, data_dir), group_cols=["type_id"], with_total=True)
    return s.select("type_id", "n", "log_loss")


_CLIPPED = "least(greatest(p, pow(2e0, -52)), 1 - pow(2e0, -52))"
LOG_LOSS_SQL = SCORED_SHOTS_SQL + f"""
SELECT type_id, count(*) AS n, avg(-(y * ln({_CLIPPED}) + (1 - y) * ln(1 - {_CLIPPED}))) AS log_loss
FROM grp GROUP BY type_id"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(scored_shots(spark, data_dir), group_cols=["type_id"], with_total=True)


_AUC_PAIRS = """
auc AS (
  SELECT g1.type_id, sum(CASE WHEN g1.p > g2.p THEN 1e0 WHEN g1.p = g2.p THEN 0.5e0 ELSE 0e0 END) AS u
  FROM grp g1 JOIN grp g2 ON g1.type_id IS NOT DISTINCT FROM g2.type_id AND g1.y = 1 AND g2.y = 0
  GROUP BY g1.type_id
),
cls AS (SELECT type_id, count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg FROM grp GROUP BY type_id)"""

ROC_AUC_SQL = SCORED_SHOTS_SQL + "," + _AUC_PAIRS + """
SELECT cls.type_id, n_pos, n_neg, CASE WHEN n_pos > 0 AND n_neg > 0 THEN u / (n_pos * n_neg) END AS roc_auc
FROM cls LEFT JOIN auc ON auc.type_id IS NOT DISTINCT FROM cls.type_id"""


def normalized_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.normalized_metrics(scored_shots(spark, data_dir), group_cols=["type_id"], with_total=True)


NORMALIZED_METRICS_SQL = SCORED_SHOTS_SQL + "," + _AUC_PAIRS + f""",
m AS (
  SELECT type_id, avg(y::DOUBLE) AS r, avg((p - y) * (p - y)) AS brier,
         avg(-(y * ln({_CLIPPED}) + (1 - y) * ln(1 - {_CLIPPED}))) AS log_loss
  FROM grp GROUP BY type_id
)
SELECT m.type_id, r AS base_rate,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN brier END AS brier,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN brier / (r * (1 - r)) END AS brier_norm,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN log_loss END AS log_loss,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN log_loss / (-(r * ln(r) + (1 - r) * ln(1 - r))) END AS log_loss_norm,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN u / (n_pos * n_neg) END AS roc_auc
FROM m JOIN cls ON cls.type_id IS NOT DISTINCT FROM m.type_id LEFT JOIN auc ON auc.type_id IS NOT DISTINCT FROM m.type_id"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(scored_shots(spark, data_dir))


ROC_CURVE_SQL = SCORED_SHOTS_SQL + """,
t AS (SELECT DISTINCT p AS threshold FROM sh),
tot AS (SELECT count(*) FILTER (WHERE y = 1) AS n_p, count(*) FILTER (WHERE y = 0) AS n_n FROM sh)
SELECT threshold, count(*) FILTER (WHERE sh.y = 1) AS tp, count(*) FILTER (WHERE sh.y = 0) AS fp,
  CASE WHEN any_value(n_p) > 0 THEN count(*) FILTER (WHERE sh.y = 1) / any_value(n_p) END AS tpr,
  CASE WHEN any_value(n_n) > 0 THEN count(*) FILTER (WHERE sh.y = 0) / any_value(n_n) END AS fpr
FROM t JOIN sh ON sh.p >= t.threshold CROSS JOIN tot GROUP BY threshold"""


def classification_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    s = metrics.summary_metrics(scored_shots(spark, data_dir), group_cols=["type_id"], with_total=True,
                                threshold=threshold)
    return s.select("type_id", "tp", "fp", "tn", "fn", ((F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"))


CLASSIFICATION_REPORT_SQL = SCORED_SHOTS_SQL + """
SELECT type_id, count(*) FILTER (WHERE p > 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE p > 0.5 AND y = 0) AS fp,
  count(*) FILTER (WHERE p <= 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE p <= 0.5 AND y = 1) AS fn,
  count(*) FILTER (WHERE (p > 0.5) = (y = 1)) / count(*) AS accuracy
FROM grp GROUP BY type_id"""


def roc_auc_binned(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    return metrics.roc_auc_binned(scored_shots(spark, data_dir), group_cols=["type_id"], with_total=True, bins=bins)


def dummy_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of constant classifiers for the success label of all actions:
    most_frequent (the majority class as 0 or 1) and uniform (0.5).

    A constant prediction p scores r(1 - p)^2 + (1 - r)p^2 (Brier) and
    -(r ln q + (1 - r) ln(1 - q)) with q = p clipped (log loss), where r is
    the success rate, so one aggregate gives the whole table.
    """
    y = T.read_actions(spark, data_dir, by_game=False).select(feat.binary_outcome().alias("y"))
    rate = y.agg(F.avg(F.col("y").cast("double")).alias("r"))
    r = F.col("r")

    def scores(name: str, p):
        q = F.least(F.greatest(p, F.lit(metrics.EPS)), F.lit(1 - metrics.EPS))
        return F.struct(F.lit(name).alias("strategy"), p.alias("p_one"),
                        (r * (1 - p) * (1 - p) + (1 - r) * p * p).alias("brier"),
                        (-(r * F.log(q) + (1 - r) * F.log(1 - q))).alias("log_loss"),
                        F.lit(0.5).alias("roc_auc"))

    most = F.when(r > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    rows = rate.select(F.explode(F.array(scores("most_frequent", most), scores("uniform", F.lit(0.5)))).alias("s"))
    return rows.select("s.*")


DUMMY_BASELINES_SQL = f"""
WITH a AS (SELECT DISTINCT game_id, action_id, CASE WHEN result_id = 1 THEN 1 ELSE 0 END AS y FROM actions),
r AS (SELECT avg(y) AS r FROM a),
s AS (SELECT 'most_frequent' AS strategy, CASE WHEN r > 0.5 THEN 1e0 ELSE 0e0 END AS p FROM r
      UNION ALL SELECT 'uniform', 0.5e0),
x AS (SELECT s.strategy, s.p, a.y FROM s CROSS JOIN a)
SELECT strategy, any_value(p) AS p_one, avg((p - y) * (p - y)) AS brier,
  avg(-(y * ln({_CLIPPED}) + (1 - y) * ln(1 - {_CLIPPED}))) AS log_loss, 0.5e0 AS roc_auc
FROM x GROUP BY strategy"""
