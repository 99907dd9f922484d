"""A made-up eight-action game whose values can be checked by hand: the
halfway tie, a change of team after exactly 10 s, distance to the actor's own
goal, a goal at minute 0, the reset after a goal, the corner and penalty
priors, a change of period and an own goal."""

import pytest
from pyspark.sql import functions as F

from touchline.functions import clock
from touchline.operators import gamestate, valuation
from touchline.plans.action_tables import action_geometry_of

# action_id, period, seconds, team, type_id, result_id, start x/y, end x/y, p_scores, p_concedes
ROWS = [
    (0, 1, 0.0, 10, 0, 1, 52.5, 34.0, 55.5, 38.0, 0.02, 0.01),
    (1, 1, 4.0, 10, 0, 2, 55.5, 38.0, 81.0, 41.0, 0.01, 0.03),
    (2, 1, 14.0, 20, 4, 1, 81.0, 41.0, 12.0, 46.0, 0.05, 0.02),
    (3, 1, 18.0, 20, 11, 1, 12.0, 46.0, 0.0, 34.0, 0.95, 0.00),
    (4, 1, 25.0, 10, 0, 1, 52.5, 34.0, 45.0, 34.0, 0.02, 0.01),
    (5, 1, 900.0, 10, 5, 0, 105.0, 0.0, 99.0, 34.0, 0.03, 0.01),
    (6, 2, 5.0, 10, 12, 1, 94.0, 34.0, 105.0, 34.0, 0.98, 0.00),
    (7, 2, 960.0, 20, 19, 3, 102.0, 30.0, 105.0, 34.0, 0.00, 0.90),
]

# action_id: goal_side, distance, distance_to_goal, angle, minute, scores, concedes, goalscore_diff, off, def, vaep
EXPECTED = {
    0: ("right", 5.0, 49.6614, None, 0, True, True, 0, 0.0, 0.0, 0.0),
    1: ("right", 25.6759, 25.0, None, 0, True, True, 0, -0.01, -0.02, -0.03),
    2: ("right", 69.1809, 93.771, None, 0, True, True, 0, 0.02, -0.01, 0.01),
    3: ("left", 16.9706, 0.0, -45.0, 0, True, True, 0, 0.9, 0.02, 0.92),
    4: ("right", 7.5, 60.0, None, 0, True, False, -1, 0.02, -0.01, 0.01),
    5: ("right", 34.5254, 6.0, None, 15, True, False, -1, -0.0165, -0.01, -0.0265),
    6: ("right", 11.0, 0.0, None, 45, True, False, -1, 0.187547, 0.0, 0.187547),
    7: ("right", 5.0, 0.0, None, 61, False, True, 0, 0.0, -0.9, -0.9),
}


@pytest.fixture()
def game(spark):
    schema = ("action_id long, period_id int, time_seconds double, team_id long, type_id int, result_id int, "
              "start_x double, start_y double, end_x double, end_y double, p_scores double, p_concedes double")
    return spark.createDataFrame(ROWS, schema).withColumn("game_id", F.lit(1).cast("long")).repartition(3)


def test_worked_game(game):
    vals = {r["action_id"]: r for r in valuation.action_values(game).collect()}
    labels = {r["action_id"]: r for r in gamestate.vaep_labels(game).collect()}
    score = {r["action_id"]: r for r in gamestate.running_score(game).collect()}
    geo = {r["action_id"]: r for r in action_geometry_of(game).collect()}
    minute = {r["action_id"]: r["m"] for r in game.select("action_id", clock.match_minute().alias("m")).collect()}
    for a, (side, dist, to_goal, angle, m, sc, co, diff, off, dfn, vaep) in EXPECTED.items():
        g = geo[a]
        assert g["goal_side"] == side
        assert g["action_distance"] == pytest.approx(dist, abs=1e-4)
        assert g["distance_to_goal"] == pytest.approx(to_goal, abs=1e-3)
        assert (g["shot_angle_centered"] is None) if angle is None else g["shot_angle_centered"] == pytest.approx(angle)
        assert minute[a] == m
        assert (labels[a]["scores"], labels[a]["concedes"]) == (sc, co)
        assert score[a]["goalscore_diff"] == diff
        assert vals[a]["offensive_value"] == pytest.approx(off, abs=1e-9)
        assert vals[a]["defensive_value"] == pytest.approx(dfn, abs=1e-9)
        assert vals[a]["vaep_value"] == pytest.approx(vaep, abs=1e-9)
