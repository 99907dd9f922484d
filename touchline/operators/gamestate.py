"""Ordered per-game computations: goals, running score, labels and game states.

All windows are partitioned by game (plus an optional scenario column) and
ordered by period and action id, so they run inside the partitioning that
``distinct_actions`` creates, without another shuffle. A game holds a bounded
number of actions, so no window partition grows with the data.

Goals are tracked per side rather than per acting team: side A is the lowest
team id acting in the game, side B every other team. Each row carries
``_goal_a`` and ``_goal_b`` (0/1), so frames do not depend on who acts later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import geometry as geo
from touchline.functions.vocab import SHOT_TYPES

SCENARIOS = ("actual", "success", "fail")
OWN_GOAL = 3


def game_window(part_cols: Sequence[str] = ()) -> Window:
    return Window.partitionBy(*part_cols, "game_id").orderBy("period_id", "action_id")


def with_scenarios(actions: DataFrame, scenarios: Sequence[str] = SCENARIOS) -> DataFrame:
    """One copy of each action per scenario with result_id forced.

    'actual' keeps the result (NULL stays NULL), 'success' sets 1, 'fail' sets 0.
    The explode is narrow, so the game partitioning is kept.
    """
    df = actions.withColumn("scenario", F.explode(F.array(*[F.lit(s) for s in scenarios])))
    forced = (F.when(F.col("scenario") == "success", F.lit(1))
              .when(F.col("scenario") == "fail", F.lit(0))
              .otherwise(F.col("result_id")).cast("int"))
    return df.withColumn("result_id", forced)


def is_shot_goal(type_col="type_id", result_col="result_id") -> Column:
    return F.coalesce(F.col(type_col).isin(*SHOT_TYPES) & (F.col(result_col) == 1), F.lit(False))


def is_own_goal(result_col="result_id") -> Column:
    return F.coalesce(F.col(result_col) == OWN_GOAL, F.lit(False))


def with_side_goals(df: DataFrame, part_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``_side_a`` (lowest acting team of the game) and per-side goal flags."""
    whole = Window.partitionBy(*part_cols, "game_id")
    df = df.withColumn("_side_a", F.min("team_id").over(whole))
    own = is_shot_goal().cast("int")
    other = is_own_goal().cast("int")
    on_a = F.col("team_id") == F.col("_side_a")
    return (df.withColumn("_goal_a", F.when(on_a, own).otherwise(other))
              .withColumn("_goal_b", F.when(on_a, other).otherwise(own)))


def running_score(df: DataFrame, part_cols: Sequence[str] = ()) -> DataFrame:
    """Add goalscore_team, goalscore_opponent and goalscore_diff before each action."""
    df = with_side_goals(df, part_cols)
    before = game_window(part_cols).rowsBetween(Window.unboundedPreceding, -1)
    a = F.coalesce(F.sum("_goal_a").over(before), F.lit(0))
    b = F.coalesce(F.sum("_goal_b").over(before), F.lit(0))
    on_a = F.col("team_id") == F.col("_side_a")
    df = (df.withColumn("goalscore_team", F.when(on_a, a).otherwise(b).cast("int"))
            .withColumn("goalscore_opponent", F.when(on_a, b).otherwise(a).cast("int")))
    df = df.withColumn("goalscore_diff", (F.col("goalscore_team") - F.col("goalscore_opponent")).cast("int"))
    return df.drop("_side_a", "_goal_a", "_goal_b")


def scores(horizon: int, part_cols: Sequence[str] = ()) -> Column:
    """The acting team gets a goal within this and the next horizon-1 actions."""
    ahead = game_window(part_cols).rowsBetween(0, horizon - 1)
    a = F.max("_goal_a").over(ahead) == 1
    b = F.max("_goal_b").over(ahead) == 1
    return F.when(F.col("team_id") == F.col("_side_a"), a).otherwise(b).alias("scores")


def concedes(horizon: int, part_cols: Sequence[str] = ()) -> Column:
    """The other team gets a goal within this and the next horizon-1 actions."""
    ahead = game_window(part_cols).rowsBetween(0, horizon - 1)
    a = F.max("_goal_a").over(ahead) == 1
    b = F.max("_goal_b").over(ahead) == 1
    return F.when(F.col("team_id") == F.col("_side_a"), b).otherwise(a).alias("concedes")


def goal_from_shot(horizon: int, part_cols: Sequence[str] = ()) -> Column:
    """The action is a scoring shot of any kind."""
    return is_shot_goal().alias("goal_from_shot")


DEFAULT_LABELS = [scores, concedes, goal_from_shot]


def build_labels(df: DataFrame, fns=tuple(DEFAULT_LABELS), part_cols: Sequence[str] = (),
                 horizon: int = 10) -> DataFrame:
    """Apply label functions (``fn(horizon, part_cols) -> Column``) over the
    per-side goal flags (``_goal_a``, ``_goal_b``, ``_side_a``) of each game;
    the extension point for labels of other horizons or kinds."""
    flagged = with_side_goals(df, part_cols)
    out = flagged.select("*", *[fn(horizon, part_cols) for fn in fns])
    return out.drop("_side_a", "_goal_a", "_goal_b")


def vaep_labels(df: DataFrame, part_cols: Sequence[str] = (), horizon: int = 10) -> DataFrame:
    """Add scores, concedes (a goal within this and the next horizon-1 actions
    of the game) and goal_from_shot."""
    return build_labels(df, DEFAULT_LABELS, part_cols, horizon)


STATE_COLUMNS = ("team_id", "type_id", "result_id", "bodypart_id", "period_id",
                 "time_seconds", "start_x", "start_y", "end_x", "end_y")
X_COLUMNS = ("start_x", "end_x")
Y_COLUMNS = ("start_y", "end_y")


def with_away_team(actions: DataFrame, games: DataFrame) -> DataFrame:
    """Left-join the game's away team id (NULL for unknown games)."""
    away = games.select("game_id", F.col("away_team_id").alias("_away_team_id")).dropDuplicates(["game_id"])
    return actions.join(away, "game_id", "left")


def game_states(df: DataFrame, nb_states: int = 3, part_cols: Sequence[str] = (),
                state_columns: Sequence[str] = STATE_COLUMNS,
                x_columns: Sequence[str] = X_COLUMNS, y_columns: Sequence[str] = Y_COLUMNS,
                negate_columns: Sequence[str] = (),
                mirror: bool = True) -> DataFrame:
    """Add columns ``<c>_a<i>`` for states a0 (this action) to a(n-1).

    ai is the i-th preceding action of the same game and period; where none
    exists the period's first action stands in. If ``_away_team_id`` is present
    and a0 is by the away team, every state is mirrored (x -> 105 - x,
    y -> 68 - y, and ``negate_columns`` negated).
    """
    cols = [c for c in state_columns if c in df.columns]
    w = Window.partitionBy(*part_cols, "game_id", "period_id").orderBy("action_id")
    first = F.first(F.struct(*cols)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    df = df.withColumn("_first", first)
    flip = (F.coalesce(F.col("team_id") == F.col("_away_team_id"), F.lit(False))
            if (mirror and "_away_team_id" in df.columns) else F.lit(False))
    out = df.withColumn("_flip", flip)
    for i in range(nb_states):
        state = F.struct(*cols) if i == 0 else F.coalesce(F.lag(F.struct(*cols), i).over(w), F.col("_first"))
        out = out.withColumn(f"_s{i}", state)
        for c in cols:
            v = F.col(f"_s{i}")[c]
            if c in x_columns:
                v = F.when(F.col("_flip"), geo.mirror_x(v)).otherwise(v)
            elif c in y_columns:
                v = F.when(F.col("_flip"), geo.mirror_y(v)).otherwise(v)
            elif c in negate_columns:
                v = F.when(F.col("_flip"), -v).otherwise(v)
            out = out.withColumn(f"{c}_a{i}", v)
        out = out.drop(f"_s{i}")
    return out.drop("_first", "_flip")
