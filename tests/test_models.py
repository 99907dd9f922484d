"""Model jobs: probabilities, held-out quality and saved-model behaviour."""


import pytest
from pyspark.sql import functions as F

from touchline.operators import metrics
from touchline.plans import model_jobs as M
from touchline.plans.store_jobs import job_dir


def auc(df, p, y):
    return metrics.roc_auc(df.select(F.col(p).alias("p"), F.col(y).alias("y"))).first()["roc_auc"]


def test_success_model_job(spark, sf_dir):
    pred = M.success_model_job(spark, sf_dir)
    pdf = pred.toPandas()
    assert pdf.p_success.between(0, 1).all()
    assert auc(pred, "p_success", "is_success") > 0.5
    d = job_dir(spark, "success_model", sf_dir)
    m = {r["model"]: r["brier"] for r in spark.read.parquet(f"{d}/metrics").collect()}
    assert m["boosted_trees"] < m["train_rate"]
    again = M.success_model_job(spark, sf_dir).toPandas()
    merged = pdf.merge(again, on=["game_id", "action_id"])
    assert len(merged) == len(pdf) and (merged.p_success_x - merged.p_success_y).abs().max() < 1e-12


def test_feature_importance(spark, sf_dir):
    fi = M.feature_importance(spark, sf_dir).toPandas()
    assert len(fi) == 10 and abs(fi.importance.sum() - 1) < 1e-9
    assert sorted(fi["rank"]) == list(range(1, 11)) and (fi.importance >= 0).all()


def test_with_player_and_champion(spark, sf_dir):
    both = M.success_model_with_player(spark, sf_dir)
    pdf = both.toPandas()
    assert pdf.p_success.between(0, 1).all() and pdf.p_success_with_player.between(0, 1).all()
    assert auc(both, "p_success", "is_success") > 0.5
    assert auc(both, "p_success_with_player", "is_success") > 0.5
    base = M.success_model_job(spark, sf_dir).toPandas()
    assert set(zip(base.game_id, base.action_id)) == set(zip(pdf.game_id, pdf.action_id))
    first = M.champion_challenger(spark, sf_dir).first()
    second = M.champion_challenger(spark, sf_dir).first()
    assert first["kept"] == "challenger" and first["brier_champion"] is None
    assert second["kept"] == "champion" and second["brier_champion"] == pytest.approx(second["brier_challenger"])
    other = M.champion_challenger(spark, sf_dir, {"n_estimators": 2, "max_depth": 1})
    assert other.first()["brier_challenger"] != pytest.approx(second["brier_champion"])


def test_additive_model_terms_sum_to_logit(spark, sf_dir):
    pred = M.additive_success_model(spark, sf_dir)
    assert pred.toPandas().p_success_additive.between(0, 1).all()
    assert auc(pred, "p_success_additive", "is_success") > 0.5
    d = job_dir(spark, "additive_model", sf_dir)
    contrib = spark.read.parquet(f"{d}/contributions").toPandas()
    model = M.fit_or_load_additive(spark, sf_dir, None)
    terms = [c for c in contrib.columns if c.startswith("term_")]
    assert len(terms) == 15
    gap = (model.intercept + contrib[terms].sum(axis=1) - contrib.logit).abs().max()
    assert gap < 1e-6
    ex = M.explain_additive_model(spark, sf_dir).toPandas()
    assert len(ex) == 15 and (ex.importance >= 0).all()
    pairs = [t.split(" x ") for t in ex.term if " x " in t]
    assert len(pairs) == 5 and all(a != b for a, b in pairs)


def test_shot_goal_model_is_calibrated_in_the_mean(spark, sf_dir):
    shots = M.shot_goal_model(spark, sf_dir)
    pdf = shots.toPandas()
    assert pdf.p_goal.between(0, 1).all()
    assert abs(pdf.p_goal.mean() - pdf.is_goal.mean()) < 0.01
    assert auc(shots, "p_goal", "is_goal") > 0.5


def test_vaep_value_job(spark, sf_dir):
    vals = M.vaep_value_job(spark, sf_dir)
    pdf = vals.toPandas()
    assert set(pdf.scenario) == {"actual", "success", "fail"}
    assert pdf.p_scores.between(0, 1).all() and pdf.p_concedes.between(0, 1).all()
    assert ((pdf.offensive_value + pdf.defensive_value - pdf.vaep_value).abs() < 1e-12).all()
    assert pdf.groupby("scenario").size().nunique() == 1
    d = job_dir(spark, "vaep_values", sf_dir)
    labels = spark.read.parquet(f"{d}/labels").where("scenario = 'actual'")
    joined = vals.where("scenario = 'actual'").join(labels.drop("scenario"), ["game_id", "action_id"])
    assert auc(joined.withColumn("y", F.col("scores").cast("int")), "p_scores", "y") > 0.5


def test_learning_curve_pairs(spark, sf_dir):
    lc = M.learning_curve(spark, sf_dir).toPandas()
    train, _ = M.model_frames(spark, sf_dir)
    n_train = train.count()
    sizes = sorted({min(s, n_train) for s in M.LEARNING_SIZES})
    assert sorted(zip(lc.n_train, lc.max_bins)) == sorted((n, b) for n in sizes for b in M.LEARNING_BINS)
    assert lc.brier.between(0, 1).all()


def test_compare_predictions_match_the_models(spark, sf_dir):
    cp = M.compare_predictions(spark, sf_dir).toPandas()
    assert len(cp) == 3 and not cp.duplicated(["game_id", "action_id"]).any()
    gbt = M.success_model_job(spark, sf_dir).toPandas()
    add = M.additive_success_model(spark, sf_dir).toPandas()
    m = cp.merge(gbt, on=["game_id", "action_id"], suffixes=("", "_job")).merge(
        add, on=["game_id", "action_id"], suffixes=("", "_add"))
    assert len(m) == 3
    assert (m.p_success - m.p_success_job).abs().max() < 1e-12
    assert (m.p_success_additive - m.p_success_additive_add).abs().max() < 1e-9
    again = M.compare_predictions(spark, sf_dir).toPandas()
    assert set(zip(again.game_id, again.action_id)) == set(zip(cp.game_id, cp.action_id))
