"""Model jobs: success probability, the additive and shot models, and action values.

Every model is trained on one game-level split: the distinct games of the
actions in seeded halves (train holds floor(n/2) games), so that all models
are scored on the same held-out games. Fitted models, metrics and side tables
are written below the job's folder in the shared checkpoint folder; a saved
success model is reused instead of being fitted again.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import vocab
from touchline.ml import additive as add
from touchline.ml import shot_gam, success, target_encoding, value_models
from touchline.operators import features as feat
from touchline.operators import gamestate, metrics, splits, valuation
from touchline.plans import action_tables, split_jobs
from touchline.plans.store_jobs import job_dir
from touchline.session import checkpoint_root, training_frame, work_path
from touchline.sources import store
from touchline.sources import tables as T

KEYS = ["game_id", "action_id"]


# ---------------------------------------------------------------- helpers

def model_frames(spark: SparkSession, data_dir: str, carry: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(train, test) success-model frames of the seeded game halves.

    Jobs read both halves several times, so the rows are written once to the
    checkpoint folder.
    """
    checkpoint_root(spark)
    frame = feat.success_model_frame(T.read_actions(spark, data_dir, by_game=False), carry=carry).checkpoint()
    return split_jobs.train_test(frame, split_jobs.game_halves(spark, data_dir))


def _exists(spark: SparkSession, path: str) -> bool:
    return store.path_exists(spark, path)


METRICS_SCHEMA = ("model string, brier double, log_loss double, roc_auc double, brier_norm double, "
                  "log_loss_norm double, base_rate double")


def _start_metrics(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([], METRICS_SCHEMA).write.mode("overwrite").parquet(path)


def _write_metrics(pred: DataFrame, p: str, y: str, path: str, model_name: str) -> DataFrame:
    """Brier score, log loss, AUC, and the first two relative to predicting the base rate."""
    m = metrics.normalized_metrics(pred.select(F.col(p).alias("p"), F.col(y).alias("y")))
    out = m.select(F.lit(model_name).alias("model"), "brier", "log_loss", "roc_auc", "brier_norm",
                   "log_loss_norm", "base_rate")
    out.write.mode("append").parquet(path)
    return out


def record_metrics(pred: DataFrame, path: str, model_name: str) -> None:
    """Write the metrics of one scored table of the success model, in place of earlier ones."""
    _start_metrics(pred.sparkSession, path)
    _write_metrics(pred, "p_success", success.LABEL, path, model_name)


def _baseline_metrics(test: DataFrame, train_rate: float, path: str) -> None:
    """Constant predictors on the scored rows: the training rate, most frequent, uniform."""
    y = test.select(F.col(success.LABEL).alias("y"))
    consts = [("train_rate", float(train_rate)), ("most_frequent", 1.0 if train_rate > 0.5 else 0.0),
              ("uniform", 0.5)]
    rows = y.select("y", F.explode(F.array(*[F.struct(F.lit(n).alias("model"), F.lit(v).alias("p"))
                                              for n, v in consts])).alias("c")).select("c.model", "c.p", "y")
    s = metrics.summary_metrics(rows, group_cols=["model"]).select(
        "model", "brier", "log_loss", F.lit(0.5).alias("roc_auc"), F.lit(None).cast("double").alias("brier_norm"),
        F.lit(None).cast("double").alias("log_loss_norm"), "base_rate")
    s.write.mode("append").parquet(path)


def fit_or_load_success(spark: SparkSession, data_dir: str, train: DataFrame,
                        params: Mapping[str, float] | None = None, name: str = "model",
                        extra_numeric: Sequence[str] = (), refit: bool = False) -> PipelineModel:
    """The success model for these rows and parameters, fitted only if it isn't saved yet."""
    d = job_dir(spark, "success_model", data_dir)
    kind = json.dumps([sorted((params or {}).items()), list(extra_numeric)])
    path = f"{d}/{name}" + (f"-{hashlib.sha1(kind.encode()).hexdigest()[:12]}" if params else "")
    if not refit and _exists(spark, f"{path}/metadata"):
        return PipelineModel.load(path)
    fitted = success.success_pipeline(params, extra_numeric=extra_numeric).fit(training_frame(train))
    fitted.write().overwrite().save(path)
    return fitted


# ---------------------------------------------------------------- success model

def success_model_job(spark: SparkSession, data_dir: str, params: Mapping[str, float] | None = None) -> DataFrame:
    """Train (or reuse) the boosted-tree success model on the training games and
    score every action of the test games; records test metrics and baselines."""
    d = job_dir(spark, "success_model", data_dir)
    train, test = model_frames(spark, data_dir)
    model = fit_or_load_success(spark, data_dir, train, params)
    pred = success.score(model, test).checkpoint()
    path = f"{d}/metrics"
    _start_metrics(spark, path)
    _write_metrics(pred, "p_success", success.LABEL, path, "boosted_trees")
    rate = train.agg(F.avg(success.LABEL)).first()[0] or 0.0
    _baseline_metrics(test, rate, path)
    return pred


def success_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed success per tenth of probability, for each action type and for all (type NULL)."""
    types = T.read_actions(spark, data_dir, by_game=False).select(*KEYS, "type_id")
    band = F.least(F.floor(F.col("p_success") * 10) + 1, F.lit(10)).cast("int")
    rows = success_model_job(spark, data_dir).join(types, KEYS).select(
        F.explode(F.array("type_id", F.lit(None).cast("int"))).alias("type_id"), band.alias("band"), "p_success", success.LABEL)
    return rows.groupBy("type_id", "band").agg(
        F.count("*").alias("n"), F.avg("p_success").alias("p_success_mean"), F.avg(success.LABEL).alias("success_rate")).withColumn(
        "gap", F.col("p_success_mean") - F.col("success_rate"))


def success_model_next_season(spark: SparkSession, data_dir: str, parallelism: int = 2) -> DataFrame:
    """For each season but the first, a success model fitted on all seasons before it and scored on that season.

    Seasons are ordered by name. Category codes, trees and the baseline (the
    success rate) come from earlier seasons only.
    """
    checkpoint_root(spark)
    names = T.read_competitions(spark, data_dir).select("competition_id", "season_id", "season_name")
    season = T.read_games(spark, data_dir).dropDuplicates(["game_id"]).join(names, ["competition_id", "season_id"]).select("game_id", "season_name")
    frame = feat.success_model_frame(T.read_actions(spark, data_dir, by_game=False)).join(season, "game_id").checkpoint()
    counted = frame.groupBy("season_name").agg(F.count("*").alias("n"), F.sum(success.LABEL).alias("successes")).orderBy("season_name").collect()

    def test(place: int) -> tuple:
        before, name = counted[:place], counted[place]["season_name"]
        n_train = sum(r["n"] for r in before)
        rate = sum(r["successes"] for r in before) / n_train
        model = success.success_pipeline().fit(training_frame(frame.where(F.col("season_name") < name)))
        pred = success.score(model, frame.where(F.col("season_name") == name)).select(F.col("p_success").alias("p"), F.col(success.LABEL).alias("y"))
        pred = pred.checkpoint()
        found, auc = metrics.summary_metrics(pred).first(), metrics.roc_auc(pred).first()["roc_auc"]
        base = pred.select(F.avg((F.lit(rate) - F.col("y")) ** 2)).first()[0]
        return name, n_train, counted[place]["n"], found["brier"], found["log_loss"], auc, base

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(test, range(1, len(counted))))
    return spark.createDataFrame(rows, "season_name string, n_train long, n_test long, brier double, log_loss double, roc_auc double, "
                                       "brier_baseline double")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The success model's features by descending importance (ties by name)."""
    train, _ = model_frames(spark, data_dir)
    model = fit_or_load_success(spark, data_dir, train)
    rows = success.importances(model)
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


def success_model_with_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """The success model without and with the player, encoded out of fold as
    the player's training success rate; both score the same test actions."""
    d = job_dir(spark, "success_model", data_dir)
    train, test = model_frames(spark, data_dir, carry=["player_id"])
    base = fit_or_load_success(spark, data_dir, train.drop("player_id"))
    enc_train, table, prior = target_encoding.fit_out_of_fold(train, "player_id", success.LABEL, "player_rate")
    enc_test = target_encoding.apply_encoding(test, table, "player_id", "player_rate", prior)
    with_player = fit_or_load_success(spark, data_dir, enc_train, name="model_with_player",
                                      extra_numeric=["player_rate"])
    p0 = success.score(base, test)
    p1 = success.score(with_player, enc_test, out="p_success_with_player", keep=KEYS)
    pred = p0.join(p1, KEYS).checkpoint()
    path = f"{d}/metrics_with_player"
    _start_metrics(spark, path)
    _write_metrics(pred, "p_success", success.LABEL, path, "without_player")
    _write_metrics(pred, "p_success_with_player", success.LABEL, path, "with_player")
    return pred.select("game_id", "action_id", "is_success", "p_success", "p_success_with_player")


def champion_challenger(spark: SparkSession, data_dir: str, params: Mapping[str, float] | None = None) -> DataFrame:
    """Keep the success model fitted with ``params`` only if its Brier score is
    strictly lower than the saved champion's (or there is no champion).

    The champion outlives changes of the input. Its training games are saved
    with it, and neither model is scored on a game that either was trained on.
    """
    d = work_path(spark, "success_champion", hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12])
    train, test = model_frames(spark, data_dir)
    challenger = fit_or_load_success(spark, data_dir, train, params)
    current = f"{d}/current"
    saved = spark.read.parquet(current).first()["path"] if _exists(spark, f"{current}/_SUCCESS") else None
    if saved:
        test = test.join(spark.read.parquet(f"{saved}/games"), "game_id", "left_anti")
    brier = lambda m: metrics.summary_metrics(success.score(m, test).select(
        F.col("p_success").alias("p"), F.col(success.LABEL).alias("y"))).first()["brier"]
    b_new, b_old = brier(challenger), brier(PipelineModel.load(f"{saved}/model")) if saved else None
    kept = "challenger" if saved is None or (b_old is not None and b_new < b_old) else "champion"
    if kept == "challenger":
        new = f"{d}/{uuid.uuid4().hex}"
        challenger.write().save(f"{new}/model")
        train.select("game_id").distinct().write.parquet(f"{new}/games")
        # the pointer is written last, so a stopped run leaves the old champion in place
        spark.createDataFrame([(new,)], "path string").write.mode("overwrite").parquet(current)
    return spark.createDataFrame([(b_old, b_new, kept)],
                                 "brier_champion double, brier_challenger double, kept string")


# ---------------------------------------------------------------- additive model

def fit_or_load_additive(spark: SparkSession, data_dir: str, train: DataFrame, max_bins: int = 32,
                         name: str | None = None) -> add.AdditiveModel:
    d = job_dir(spark, "additive_model", data_dir)
    path = f"{d}/{name or f'model_{max_bins}_bins'}"
    if name is None and _exists(spark, f"{path}/_SUCCESS"):
        return add.AdditiveModel.load(spark, path)
    model = add.fit_additive(training_frame(train), feat.BASE_NUMERIC, feat.BASE_CATEGORIES, success.LABEL,
                             max_bins=max_bins)
    model.save(spark, path)
    return model


def additive_success_model(spark: SparkSession, data_dir: str, max_bins: int = 32) -> DataFrame:
    """Additive model (binned shape per feature, five pair terms) on the
    training games; scores the test actions and writes their term contributions."""
    d = job_dir(spark, "additive_model", data_dir)
    train, test = model_frames(spark, data_dir)
    model = fit_or_load_additive(spark, data_dir, train, max_bins)
    scored = model.contributions(test)
    terms = [c for c in scored.columns if c.startswith("term_")]
    scored.select(*KEYS, *terms, "logit", "p").write.mode("overwrite").parquet(f"{d}/contributions")
    model.shape_table(spark).write.mode("overwrite").parquet(f"{d}/shapes")
    pred = spark.read.parquet(f"{d}/contributions").join(test.select(*KEYS, success.LABEL), KEYS)
    path = f"{d}/metrics"
    _start_metrics(spark, path)
    _write_metrics(pred, "p", success.LABEL, path, "additive")
    return pred.select("game_id", "action_id", "is_success", F.col("p").alias("p_success_additive"))


def explain_additive_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each term of the additive model, and its per-bin shape table."""
    d = job_dir(spark, "additive_model", data_dir)
    train, _ = model_frames(spark, data_dir)
    model = fit_or_load_additive(spark, data_dir, train)
    model.shape_table(spark).write.mode("overwrite").parquet(f"{d}/shapes")
    ranked = sorted(model.importance.items(), key=lambda kv: (-kv[1], kv[0]))
    return spark.createDataFrame([(t, float(v), i + 1) for i, (t, v) in enumerate(ranked)],
                                 "term string, importance double, rank int")


LEARNING_SIZES = (10000, 20000, 30000, 40000, 50000, 60000, 100000, 200000)
LEARNING_BINS = (16, 32, 64, 128)


def learning_curve(spark: SparkSession, data_dir: str, sizes: Sequence[int] = LEARNING_SIZES,
                   bins: Sequence[int] = LEARNING_BINS, seed: int = 42, parallelism: int = 4) -> DataFrame:
    """Test Brier score of the additive model by training size and bin count.

    A smaller sample is part of every larger one, so each is drawn from the one
    before it. The models of a sample are fitted concurrently.
    """
    train, test = model_frames(spark, data_dir)
    sample = training_frame(train)
    test = test.checkpoint()
    n_train = sample.count()

    def brier(rows: DataFrame, b: int) -> float:
        model = add.fit_additive(rows, feat.BASE_NUMERIC, feat.BASE_CATEGORIES, success.LABEL, max_bins=b)
        scored = model.contributions(test)
        return float(scored.select(F.avg((F.col("p") - F.col(success.LABEL)) ** 2)).first()[0])

    rows = []
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for n in sorted({min(s, n_train) for s in sizes}, reverse=True):
            sample = training_frame(splits.sample_exact(sample, KEYS, n, seed))
            rows += [(int(n), int(b), found) for b, found in zip(bins, pool.map(brier, [sample] * len(bins), bins))]
    return spark.createDataFrame(sorted(rows), "n_train bigint, max_bins int, brier double")


def compare_predictions(spark: SparkSession, data_dir: str, n: int = 3, seed: int = 42) -> DataFrame:
    """A few seeded test actions with features, label and both models' predictions."""
    train, test = model_frames(spark, data_dir)
    picked = splits.sample_exact(test, KEYS, n, seed)
    gbt = success.score(fit_or_load_success(spark, data_dir, train), picked, keep=KEYS)
    additive = fit_or_load_additive(spark, data_dir, train).contributions(picked).select(
        *KEYS, F.col("p").alias("p_success_additive"))
    acts = T.read_actions(spark, data_dir, by_game=False).select(*KEYS, "type_id")
    out = picked.join(gbt, KEYS).join(additive, KEYS).join(acts, KEYS)
    return out.select("game_id", "action_id", "start_x", "start_y", "end_x", "end_y", "type_id",
                      "is_success", "p_success", "p_success_additive")


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes of action type and body part fitted on all distinct
    actions, both columns in one pass."""
    frame = feat.success_model_frame(T.read_actions(spark, data_dir, by_game=False))
    cols = list(feat.BASE_CATEGORIES)
    fitted = StringIndexer(inputCols=cols, outputCols=[f"{c}_code" for c in cols], stringOrderType="alphabetAsc",
                           handleInvalid="keep").fit(frame)
    rows = []
    for col, labels in zip(cols, fitted.labelsArray):
        rows += [(col, v, i) for i, v in enumerate(labels)]
        rows.append((col, None, len(labels)))
    return spark.createDataFrame(rows, "column_name string, value string, code int")


ENCODE_CATEGORIES_SQL = f"""
WITH a AS (SELECT DISTINCT game_id, action_id, type_id, bodypart_id FROM actions),
n AS (
  SELECT DISTINCT 'type_name' AS column_name, {vocab.sql_lookup(vocab.ACTION_TYPES, 'type_id')} AS value FROM a
  UNION SELECT DISTINCT 'bodypart_name', {vocab.sql_lookup(vocab.BODYPARTS, 'bodypart_id')} FROM a
),
seen AS (SELECT * FROM n WHERE value IS NOT NULL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM seen
UNION ALL
SELECT column_name, NULL, CAST(count(*) AS INTEGER) FROM seen GROUP BY column_name"""


# ---------------------------------------------------------------- shot model

def shot_goal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal probability of plain shots from smooth terms of distance and angle
    and a linear minute term, fitted on all shots and scoring them; fit
    statistics are written beside the model."""
    d = job_dir(spark, "shot_goal_model", data_dir)
    shots = training_frame(action_tables.shot_features_of(
        T.read_actions(spark, data_dir, by_game=False, where=action_tables.plain_shots())))
    gam = shot_gam.fit_shot_gam(shots, ["dist_to_goal", "angle"], ["minute"], "is_goal")
    spark.createDataFrame([(k, v) for k, v in gam.stats.items()], "statistic string, value double") \
        .write.mode("overwrite").parquet(f"{d}/fit_statistics")
    gam.model.write().overwrite().save(f"{d}/model")
    pred = gam.predict(shots)
    return pred.select("game_id", "action_id", "dist_to_goal", "angle", "minute", "is_goal", "p_goal")


# ---------------------------------------------------------------- action values

def vaep_value_job(spark: SparkSession, data_dir: str, n_trees: int = 50, depth: int = 3) -> DataFrame:
    """End to end: halves of the games, features and labels, scoring and
    conceding models fitted on the training games as played, and values of
    every test action under the three outcome scenarios."""
    d = job_dir(spark, "vaep_values", data_dir)
    acts = T.read_actions(spark, data_dir)
    halves = split_jobs.game_halves(spark, data_dir)
    acts = acts.join(halves.select("game_id", "split"), "game_id")
    games = T.read_games(spark, data_dir)
    labelled = gamestate.vaep_labels(acts).checkpoint()  # both halves read it
    rows = labelled.count()

    train = T.partition_by_game(labelled.where(F.col("split") == "train"), rows)
    train_states = feat.states_for_features(train, games, 1)
    train_x, names = value_models.value_feature_frame(train_states, carry=["scores", "concedes"])
    train_x = training_frame(value_models.assemble(train_x, names).select("game_id", "action_id", "features",
                                                                          "scores", "concedes"))
    models = value_models.fit_value_models(train_x, n_trees, depth)
    for label, m in models.items():
        m.write().overwrite().save(f"{d}/model_{label}")

    test = T.partition_by_game(labelled.where(F.col("split") == "test"), len(gamestate.SCENARIOS) * rows)
    test = gamestate.with_scenarios(test)
    test_states = feat.states_for_features(test, games, 1, part_cols=("scenario",))
    carry = ["team_id", "type_id", "result_id", "period_id", "time_seconds", "scores", "concedes"]
    test_x, names = value_models.value_feature_frame(test_states, carry=carry)
    test_x.write.mode("overwrite").partitionBy("scenario").parquet(f"{d}/features")
    stored_x = spark.read.parquet(f"{d}/features").select(*test_x.columns)
    scored = value_models.predict(models, value_models.assemble(stored_x, names)).drop("features")
    preds = scored.select("scenario", "game_id", "action_id", *carry, "p_scores", "p_concedes")
    preds.write.mode("overwrite").partitionBy("scenario").parquet(f"{d}/predictions")
    stored = spark.read.parquet(f"{d}/predictions")
    values = valuation.action_values(T.partition_by_game(stored, stored.count()))
    out = values.select("scenario", "game_id", "action_id", "team_id", "type_id", "result_id", "p_scores",
                        "p_concedes", "offensive_value", "defensive_value", "vaep_value")
    out.write.mode("overwrite").partitionBy("scenario").parquet(f"{d}/values")
    stored.select("scenario", "game_id", "action_id", "scores", "concedes").write.mode("overwrite") \
        .partitionBy("scenario").parquet(f"{d}/labels")
    mpath = f"{d}/metrics"
    _start_metrics(spark, mpath)
    actual = stored.where(F.col("scenario") == "actual")
    for label, p in (("scores", "p_scores"), ("concedes", "p_concedes")):
        _write_metrics(actual.withColumn("_y", F.col(label).cast("int")), p, "_y", mpath, label)
    return spark.read.parquet(f"{d}/values").select(
        "scenario", "game_id", "action_id", "team_id", "type_id", "result_id", "p_scores", "p_concedes",
        "offensive_value", "defensive_value", "vaep_value")
