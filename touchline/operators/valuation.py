"""Action values from consecutive scoring and conceding probabilities.

The value of an action is the change it causes in the acting team's chance of
scoring and of conceding soon. Given per-action probabilities ``p_scores`` and
``p_concedes`` (from the value models, one set per scenario), the value is
computed against the previous action of the same game:

1. (before_s, before_c) is the previous action's (p_scores, p_concedes),
   swapped if that action was by the other team; a game's first action is its
   own predecessor.
2. Both are 0 after more than ``max_gap`` seconds, a change of period, or a
   scoring shot.
3. Penalties and corners start from fixed priors for before_s.
4. offensive_value = p_scores - before_s, defensive_value = before_c -
   p_concedes, vaep_value is their sum.

One window per (scenario, game), inside the game partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.gamestate import game_window

PENALTY_PRIOR = 0.792453
CORNER_PRIOR = 0.0465
MAX_GAP_SECONDS = 10.0

_PREV_FIELDS = ("team_id", "period_id", "time_seconds", "type_id", "result_id",
                "p_scores", "p_concedes")


def action_values(df: DataFrame, part_cols: Sequence[str] = ("scenario",),
                  penalty_prior: float = PENALTY_PRIOR, corner_prior: float = CORNER_PRIOR,
                  max_gap: float = MAX_GAP_SECONDS, penalty_types: Sequence[int] = (12,),
                  corner_types: Sequence[int] = (5, 6), shot_types: Sequence[int] = (11, 12, 13)) -> DataFrame:
    """Add offensive_value, defensive_value and vaep_value.

    ``df`` needs game_id, action_id, period_id, time_seconds, team_id, type_id,
    result_id, p_scores, p_concedes and the ``part_cols`` present in it.
    """
    part_cols = [c for c in part_cols if c in df.columns]
    me = F.struct(*[F.col(c) for c in _PREV_FIELDS])
    prev = F.coalesce(F.lag(me, 1).over(game_window(part_cols)), me)
    df = df.withColumn("_prev", prev)
    p = F.col("_prev")
    same_team = p["team_id"] == F.col("team_id")
    before_s = F.when(same_team, p["p_scores"]).otherwise(p["p_concedes"])
    before_c = F.when(same_team, p["p_concedes"]).otherwise(p["p_scores"])
    reset = ((F.col("time_seconds") - p["time_seconds"] > max_gap)
             | (p["period_id"] != F.col("period_id"))
             | F.coalesce(p["type_id"].isin(*shot_types) & (p["result_id"] == 1), F.lit(False)))
    before_s = F.when(reset, F.lit(0.0)).otherwise(before_s)
    before_c = F.when(reset, F.lit(0.0)).otherwise(before_c)
    before_s = (F.when(F.col("type_id").isin(*penalty_types), F.lit(penalty_prior))
                .when(F.col("type_id").isin(*corner_types), F.lit(corner_prior))
                .otherwise(before_s))
    df = (df.withColumn("offensive_value", F.col("p_scores") - before_s)
            .withColumn("defensive_value", before_c - F.col("p_concedes")))
    df = df.withColumn("vaep_value", F.col("offensive_value") + F.col("defensive_value"))
    return df.drop("_prev")


def atomic_action_values(df: DataFrame, part_cols: Sequence[str] = ("scenario",),
                         goal_types: Sequence[int] = (26, 27)) -> DataFrame:
    """Values of atomic actions: steps 1 and 4 above, and a reset to 0 only
    after a goal or own-goal row (no gap, period or prior rules)."""
    part_cols = [c for c in part_cols if c in df.columns]
    fields = ("team_id", "type_id", "p_scores", "p_concedes")
    me = F.struct(*[F.col(c) for c in fields])
    prev = F.coalesce(F.lag(me, 1).over(game_window(part_cols)), me)
    df = df.withColumn("_prev", prev)
    p = F.col("_prev")
    same_team = p["team_id"] == F.col("team_id")
    reset = p["type_id"].isin(*goal_types)
    before_s = F.when(reset, F.lit(0.0)).when(same_team, p["p_scores"]).otherwise(p["p_concedes"])
    before_c = F.when(reset, F.lit(0.0)).when(same_team, p["p_concedes"]).otherwise(p["p_scores"])
    df = (df.withColumn("offensive_value", F.col("p_scores") - before_s)
            .withColumn("defensive_value", before_c - F.col("p_concedes")))
    df = df.withColumn("vaep_value", F.col("offensive_value") + F.col("defensive_value"))
    return df.drop("_prev")


def scenario_wide(values: DataFrame, value_cols: Sequence[str], keep_actual: Sequence[str] = (),
                  scenarios: Sequence[str] = ("actual", "success", "fail")) -> DataFrame:
    """Pivot long scenario rows to one row per action: ``<col>_<scenario>``.

    Grouping by (game_id, action_id) reuses the game partitioning, so the pivot
    adds no shuffle. ``keep_actual`` columns are taken from the actual row.
    """
    aggs = []
    for c in keep_actual:
        aggs.append(F.max(F.when(F.col("scenario") == "actual", F.col(c))).alias(c))
    for s in scenarios:
        for c in value_cols:
            aggs.append(F.max(F.when(F.col("scenario") == s, F.col(c))).alias(f"{c}_{s}"))
    return values.groupBy("game_id", "action_id").agg(*aggs)
