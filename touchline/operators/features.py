"""Game-state features for the value models, and the success-model frame.

A feature function takes the number of states and returns named Columns over
the ``<col>_a<i>`` state columns made by ``gamestate.game_states``. Lists of
such functions are the extension point: ``build_features`` applies any list
in one projection, so all features of all states come from a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import geometry as geo
from touchline.functions import vocab
from touchline.operators import gamestate

FeatureFn = Callable[[int], list[Column]]


def _c(name: str, i: int) -> Column:
    return F.col(f"{name}_a{i}")


def actiontype(n: int) -> list[Column]:
    return [vocab.type_name(_c("type_id", i)).alias(f"actiontype_a{i}") for i in range(n)]


def actiontype_onehot(n: int) -> list[Column]:
    return [F.coalesce(_c("type_id", i) == k, F.lit(False)).alias(f"actiontype_{name}_a{i}")
            for i in range(n) for k, name in enumerate(vocab.ACTION_TYPES)]


def folded_bodypart(col: Column) -> Column:
    """Body part name with left and right foot folded into foot."""
    return (F.when(col.isin(0, 4, 5), F.lit("foot")).when(col == 1, F.lit("head"))
            .when(col == 2, F.lit("other")).when(col == 3, F.lit("head/other")))


def bodypart(n: int) -> list[Column]:
    return [folded_bodypart(_c("bodypart_id", i)).alias(f"bodypart_name_a{i}") for i in range(n)]


def bodypart_onehot(n: int) -> list[Column]:
    out = []
    for i in range(n):
        b = _c("bodypart_id", i)
        flag = lambda cond: F.coalesce(cond, F.lit(False))
        out += [flag(b.isin(0, 4, 5)).alias(f"bodypart_foot_a{i}"),
                flag(b == 1).alias(f"bodypart_head_a{i}"),
                flag(b == 2).alias(f"bodypart_other_a{i}"),
                flag(b.isin(1, 2, 3)).alias(f"bodypart_head_other_a{i}")]
    return out


def result(n: int) -> list[Column]:
    return [vocab.result_name(_c("result_id", i)).alias(f"result_a{i}") for i in range(n)]


def result_onehot(n: int) -> list[Column]:
    return [F.coalesce(_c("result_id", i) == k, F.lit(False)).alias(f"result_{name}_a{i}")
            for i in range(n) for k, name in enumerate(vocab.RESULTS)]


def goalscore(n: int) -> list[Column]:
    return [F.col("goalscore_team"), F.col("goalscore_opponent"), F.col("goalscore_diff")]


def startlocation(n: int) -> list[Column]:
    return [c for i in range(n) for c in (_c("start_x", i).alias(f"start_x_a{i}"),
                                          _c("start_y", i).alias(f"start_y_a{i}"))]


def endlocation(n: int) -> list[Column]:
    return [c for i in range(n) for c in (_c("end_x", i).alias(f"end_x_a{i}"),
                                          _c("end_y", i).alias(f"end_y_a{i}"))]


def movement(n: int) -> list[Column]:
    out = []
    for i in range(n):
        dx = _c("end_x", i) - _c("start_x", i)
        dy = _c("end_y", i) - _c("start_y", i)
        out += [dx.alias(f"dx_a{i}"), dy.alias(f"dy_a{i}"), geo.length(dx, dy).alias(f"movement_a{i}")]
    return out


def space_delta(n: int) -> list[Column]:
    out = []
    for i in range(1, n):
        dx = _c("end_x", i) - _c("start_x", 0)
        dy = _c("end_y", i) - _c("start_y", 0)
        out += [dx.alias(f"dx_a0{i}"), dy.alias(f"dy_a0{i}"), geo.length(dx, dy).alias(f"mov_a0{i}")]
    return out


def startpolar(n: int) -> list[Column]:
    out = []
    for i in range(n):
        d, a = geo.polar_to_goal(_c("start_x", i), _c("start_y", i))
        out += [d.alias(f"start_dist_to_goal_a{i}"), a.alias(f"start_angle_to_goal_a{i}")]
    return out


def endpolar(n: int) -> list[Column]:
    out = []
    for i in range(n):
        d, a = geo.polar_to_goal(_c("end_x", i), _c("end_y", i))
        out += [d.alias(f"end_dist_to_goal_a{i}"), a.alias(f"end_angle_to_goal_a{i}")]
    return out


def team(n: int) -> list[Column]:
    return [(_c("team_id", i) == _c("team_id", 0)).alias(f"team_a{i}") for i in range(1, n)]


def time(n: int) -> list[Column]:
    out = []
    for i in range(n):
        out += [_c("period_id", i).alias(f"period_id_a{i}"), _c("time_seconds", i).alias(f"time_seconds_a{i}"),
                (2700 * (_c("period_id", i) - 1) + _c("time_seconds", i)).alias(f"time_seconds_overall_a{i}")]
    return out


def time_delta(n: int) -> list[Column]:
    return [(_c("time_seconds", 0) - _c("time_seconds", i)).alias(f"time_delta_{i}") for i in range(1, n)]


# The sixteen default feature functions of the value models.
DEFAULT_FEATURES: list[FeatureFn] = [
    actiontype, actiontype_onehot, bodypart, bodypart_onehot, result, result_onehot,
    goalscore, startlocation, endlocation, movement, space_delta, startpolar, endpolar,
    team, time, time_delta,
]


def states_for_features(actions: DataFrame, games: DataFrame | None, nb_states: int,
                        part_cols: Sequence[str] = ()) -> DataFrame:
    """De-duplicated actions with running score and mirrored game states."""
    df = gamestate.with_away_team(actions, games) if games is not None else actions
    df = gamestate.running_score(df, part_cols)
    return gamestate.game_states(df, nb_states=nb_states, part_cols=part_cols)


def build_features(states: DataFrame, fns: Sequence[FeatureFn] = tuple(DEFAULT_FEATURES),
                   nb_states: int = 1, keys: Sequence[str] = ("game_id", "action_id")) -> DataFrame:
    """Apply feature functions to game states in one projection."""
    keys = [k for k in (*keys,) if k in states.columns]
    cols = [c for fn in fns for c in fn(nb_states)]
    return states.select(*keys, *cols)


def success_model_frame(actions: DataFrame, fill_value: float = 999.0, carry: Sequence[str] = ()) -> DataFrame:
    """Input frame of the success model, one row per action.

    Geometry as the model uses it (goal side of the start point, goal distance
    from the end point, centred angle only for plain shots), vocabulary names,
    the 0/1 label, xG with NULL or NaN as 0, and every other NULL number filled.
    """
    df = actions.select(
        "game_id", "action_id", "start_x", "start_y", "end_x", "end_y", "time_seconds",
        geo.action_distance().alias("action_distance"),
        geo.goal_side().alias("_side"),
        "type_id", "bodypart_id", "result_id", "xg", *carry,
    )
    df = df.select(
        "game_id", "action_id", "start_x", "start_y", "end_x", "end_y", "time_seconds", "action_distance",
        geo.shot_angle_centered(side="_side").alias("shot_angle_centered"),
        geo.distance_to_goal(side="_side").alias("distance_to_goal"),
        vocab.type_name().alias("type_name"),
        vocab.bodypart_name().alias("bodypart_name"),
        F.when(~F.isnan("xg"), F.col("xg")).alias("xg"),
        binary_outcome().alias("is_success"), *carry,
    )
    df = df.fillna({"xg": 0.0})
    numeric = ["start_x", "start_y", "end_x", "end_y", "time_seconds", "action_distance",
               "shot_angle_centered", "distance_to_goal"]
    return df.fillna({c: fill_value for c in numeric})


def binary_outcome(result_col: str = "result_id") -> Column:
    """1 only for a successful result; offside, own goal, cards, fail and NULL give 0."""
    return F.coalesce((F.col(result_col) == 1).cast("int"), F.lit(0))


BASE_NUMERIC = ["start_x", "start_y", "end_x", "end_y", "action_distance", "shot_angle_centered",
                "distance_to_goal", "time_seconds"]
BASE_CATEGORIES = ["type_name", "bodypart_name"]
