"""Operators on small hand-built rows, against brute-force Python versions."""

import itertools
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from touchline.operators import metrics, ordered, splits


def brute_auc(rows):
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    if not pos or not neg:
        return None
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return s / (len(pos) * len(neg))


def test_exact_auc_with_ties_groups_and_total(spark):
    rnd = random.Random(7)
    rows = [(g, round(rnd.random(), 1), rnd.randint(0, 1)) for g in (1, 2, 3) for _ in range(60)]
    rows += [(4, 0.5, 1), (4, 0.5, 1)]  # one-class group
    df = spark.createDataFrame(rows, "g int, p double, y int").repartition(5)
    got = {r["g"]: r["roc_auc"] for r in metrics.roc_auc(df, group_cols=["g"], with_total=True).collect()}
    for g in (1, 2, 3, 4):
        want = brute_auc([(p, y) for gg, p, y in rows if gg == g])
        assert (got[g] is None) if want is None else got[g] == pytest.approx(want, abs=1e-12)
    assert got[None] == pytest.approx(brute_auc([(p, y) for _, p, y in rows]), abs=1e-12)


def test_binned_auc_close_to_exact(spark):
    rnd = random.Random(3)
    rows = [(rnd.random(), int(rnd.random() < 0.3)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "p double, y int")
    approx = metrics.roc_auc_binned(df).first()["roc_auc_approx"]
    assert abs(approx - brute_auc(rows)) < 0.01


def test_roc_curve_area_equals_auc(spark):
    rnd = random.Random(5)
    rows = [(round(rnd.random(), 2), rnd.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "p double, y int")
    pts = metrics.roc_curve(df).toPandas().sort_values(["fpr", "tpr"])
    xs = [0.0] + list(pts.fpr)
    ys = [0.0] + list(pts.tpr)
    area = sum((xs[i] - xs[i - 1]) * (ys[i] + ys[i - 1]) / 2 for i in range(1, len(xs)))
    assert area == pytest.approx(brute_auc(rows), abs=1e-12)


def test_prefix_sums_and_ranks_with_a_hot_group(spark):
    # one group holds most rows, as a hot club would
    rows = [("hot" if i % 10 else f"g{i % 7}", i, float(i % 13)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k int, v double").repartition(9)
    got = ordered.prefix_sums(df, ["g"], ["k"], ["v"], inclusive=True).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "k", "v"]).sort_values(["g", "k"])
    pdf["want"] = pdf.groupby("g").v.cumsum()
    m = got.merge(pdf, on=["g", "k"])
    assert len(m) == len(rows) and (m.v_cum - m.want).abs().max() < 1e-9
    ranked = ordered.rank_rows(df, [F.col("v").desc(), F.col("k")], group_cols=["g"]).toPandas()
    pdf = pdf.sort_values(["g", "v", "k"], ascending=[True, False, True])
    pdf["r"] = pdf.groupby("g").cumcount() + 1
    m = ranked.merge(pdf, on=["g", "k"])
    assert (m["rank"] == m["r"]).all()


def test_splits_depend_only_on_keys(spark):
    keys = [(i,) for i in range(101)] + [(5,), (7,)]  # repeated keys
    a = spark.createDataFrame(keys, "game_id long")
    b = spark.createDataFrame(list(reversed(keys)), "game_id long").repartition(7)
    sa = splits.split_keys(a, ["game_id"]).toPandas().sort_values("game_id").reset_index(drop=True)
    sb = splits.split_keys(b, ["game_id"]).toPandas().sort_values("game_id").reset_index(drop=True)
    assert sa.equals(sb)
    assert (sa.split == "train").sum() == 50 and len(sa) == 101
    ordered_split = splits.split_keys(a, ["game_id"], shuffle=False).toPandas()
    assert set(ordered_split[ordered_split.split == "train"].game_id) == set(range(50))
    three = splits.split_three_ways(a, ["game_id"]).toPandas()
    assert (three.split == "train").sum() == 50 and (three.split == "validation").sum() == 25


def test_stratified_split_keeps_each_share(spark):
    rows = [(i, i % 5 if i % 3 else 0) for i in range(400)]
    df = spark.createDataFrame(rows, "action_id long, team_id long").withColumn("game_id", F.lit(1).cast("long"))
    out = splits.split_stratified(df, ["game_id", "action_id"], "team_id").toPandas()
    for team, grp in out.groupby("team_id"):
        assert (grp.split == "train").sum() == len(grp) // 2


def test_sample_exact_size_and_stability(spark):
    df = spark.createDataFrame([(1, i) for i in range(500)], "game_id long, action_id long")
    s1 = splits.sample_exact(df, ["game_id", "action_id"], 37).toPandas()
    s2 = splits.sample_exact(df.repartition(6), ["game_id", "action_id"], 37).toPandas()
    assert len(s1) == 37 and set(s1.action_id) == set(s2.action_id)
    assert len(splits.sample_exact(df, ["game_id", "action_id"], 5000).toPandas()) == 500


def test_labels_near_a_goal_and_custom_label_functions(spark):
    from touchline.operators import gamestate
    # odd action ids are team 1's, even ones team 2's: team 2 scores at action 10,
    # and team 2's own goal at action 20 counts for team 1
    rows = [(1, i, 1, float(i), 1 if i % 2 else 2, 11 if i == 10 else 0, 1 if i == 10 else (3 if i == 20 else 1))
            for i in range(25)]
    df = spark.createDataFrame(rows, "game_id long, action_id long, period_id int, time_seconds double, "
                                     "team_id long, type_id int, result_id int")
    lab = {r["action_id"]: r for r in gamestate.vaep_labels(df).collect()}
    assert lab[1]["concedes"] and not lab[1]["scores"]  # the goal is exactly 9 rows ahead
    assert not lab[0]["scores"] and not lab[0]["concedes"]  # and 10 rows ahead of action 0
    assert lab[2]["scores"] and lab[10]["scores"] and lab[10]["goal_from_shot"]
    assert lab[11]["scores"] and lab[12]["concedes"] and not lab[20]["goal_from_shot"]
    short = lambda horizon, parts: gamestate.scores(1, parts).alias("scores_now")
    custom = {r["action_id"]: r["scores_now"] for r in gamestate.build_labels(df, [short]).collect()}
    assert custom[10] and not custom[9]


def test_union_batches_and_labels(spark):
    from touchline.functions import clock
    from touchline.sources.tables import union_batches
    a = spark.createDataFrame([(1, 2)], "game_id long, action_id long")
    b = spark.createDataFrame([(3, "x")], "game_id long, note string")
    rows = union_batches([a, b]).orderBy("game_id").collect()
    assert rows[0]["note"] is None and rows[1]["action_id"] is None
    got = spark.createDataFrame([(1, 10)], "game_id long, action_id long").select(clock.action_label()).first()[0]
    assert got == "1_10"


def test_atomic_values_reset_only_after_goal_rows(spark):
    from touchline.operators import valuation
    # action 1 follows a 100 s gap and a period change: no reset in the atomic chain;
    # action 2 is a goal row (type 26), so action 3 starts from zero
    rows = [(1, 0, 1, 10, 0, 0.10, 0.05), (1, 1, 2, 10, 0, 0.30, 0.02), (1, 2, 2, 20, 26, 0.90, 0.01),
            (1, 3, 2, 10, 0, 0.20, 0.04)]
    df = spark.createDataFrame(rows, "game_id long, action_id long, period_id int, team_id long, type_id int, "
                                     "p_scores double, p_concedes double")
    v = {r["action_id"]: r for r in valuation.atomic_action_values(df).collect()}
    assert v[0]["vaep_value"] == pytest.approx(0.0)
    assert v[1]["offensive_value"] == pytest.approx(0.20) and v[1]["defensive_value"] == pytest.approx(0.03)
    assert v[2]["offensive_value"] == pytest.approx(0.90 - 0.02)  # other team: scoring from conceding
    assert v[3]["offensive_value"] == pytest.approx(0.20) and v[3]["defensive_value"] == pytest.approx(-0.04)
