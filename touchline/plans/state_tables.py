"""Jobs over ordered game states: running score, labels and state features.

All of them read actions once, partition them by game, and compute every
window of a game inside that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import vocab
from touchline.operators import features as feat
from touchline.operators import gamestate
from touchline.sources import tables as T

STATE_SQL_PREFIX = """WITH a AS (
  SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY game_id, action_id ORDER BY game_id) = 1
),
g AS (SELECT DISTINCT game_id, away_team_id FROM games),
s AS (
  SELECT a.*, coalesce(a.team_id = g.away_team_id, false) AS flip,
    first_value(struct_pack(team_id := a.team_id, type_id := a.type_id, start_x := a.start_x, start_y := a.start_y,
                            end_x := a.end_x, end_y := a.end_y, time_seconds := a.time_seconds)) OVER wp AS f0,
    lag(struct_pack(team_id := a.team_id, type_id := a.type_id, start_x := a.start_x, start_y := a.start_y,
                    end_x := a.end_x, end_y := a.end_y, time_seconds := a.time_seconds), 1) OVER wp AS l1,
    lag(struct_pack(team_id := a.team_id, type_id := a.type_id, start_x := a.start_x, start_y := a.start_y,
                    end_x := a.end_x, end_y := a.end_y, time_seconds := a.time_seconds), 2) OVER wp AS l2
  FROM a LEFT JOIN g ON g.game_id = a.game_id
  WINDOW wp AS (PARTITION BY a.game_id, a.period_id ORDER BY a.action_id)
),
t AS (SELECT *, coalesce(l1, f0) AS s1, coalesce(l2, f0) AS s2 FROM s)"""

GAME_STATES_SQL = STATE_SQL_PREFIX + """
SELECT game_id, action_id,
  team_id AS team_id_a0, type_id AS type_id_a0,
  CASE WHEN flip THEN 105 - start_x ELSE start_x END AS start_x_a0,
  CASE WHEN flip THEN 68 - start_y ELSE start_y END AS start_y_a0,
  CASE WHEN flip THEN 105 - end_x ELSE end_x END AS end_x_a0,
  CASE WHEN flip THEN 68 - end_y ELSE end_y END AS end_y_a0, time_seconds AS time_seconds_a0,
  s1.team_id AS team_id_a1, s1.type_id AS type_id_a1,
  CASE WHEN flip THEN 105 - s1.start_x ELSE s1.start_x END AS start_x_a1,
  CASE WHEN flip THEN 68 - s1.start_y ELSE s1.start_y END AS start_y_a1,
  CASE WHEN flip THEN 105 - s1.end_x ELSE s1.end_x END AS end_x_a1,
  CASE WHEN flip THEN 68 - s1.end_y ELSE s1.end_y END AS end_y_a1, s1.time_seconds AS time_seconds_a1,
  s2.team_id AS team_id_a2, s2.type_id AS type_id_a2,
  CASE WHEN flip THEN 105 - s2.start_x ELSE s2.start_x END AS start_x_a2,
  CASE WHEN flip THEN 68 - s2.start_y ELSE s2.start_y END AS start_y_a2,
  CASE WHEN flip THEN 105 - s2.end_x ELSE s2.end_x END AS end_x_a2,
  CASE WHEN flip THEN 68 - s2.end_y ELSE s2.end_y END AS end_y_a2, s2.time_seconds AS time_seconds_a2
FROM t"""


def _states(spark: SparkSession, data_dir: str, nb_states: int) -> DataFrame:
    acts = gamestate.with_away_team(T.read_actions(spark, data_dir), T.read_games(spark, data_dir))
    return gamestate.game_states(acts, nb_states=nb_states)


def game_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each action with its two predecessors in the period, mirrored so that the
    acting team attacks towards x = 105."""
    st = _states(spark, data_dir, 3)
    cols = ["team_id", "type_id", "start_x", "start_y", "end_x", "end_y", "time_seconds"]
    return st.select("game_id", "action_id", *[f"{c}_a{i}" for i in range(3) for c in cols])


def state_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team, time and space deltas between an action and its two predecessors."""
    st = _states(spark, data_dir, 3)
    out = st.select("game_id", "action_id", *feat.team(3), *feat.time_delta(3), *feat.space_delta(3))
    order = ["game_id", "action_id"]
    for i in (1, 2):
        order += [f"team_a{i}", f"time_delta_{i}", f"dx_a0{i}", f"dy_a0{i}", f"mov_a0{i}"]
    return out.select(*order)


STATE_DELTAS_SQL = STATE_SQL_PREFIX + """,
m AS (
  SELECT game_id, action_id, team_id, time_seconds, s1, s2, flip,
    CASE WHEN flip THEN 105 - start_x ELSE start_x END AS sx0, CASE WHEN flip THEN 68 - start_y ELSE start_y END AS sy0,
    CASE WHEN flip THEN 105 - s1.end_x ELSE s1.end_x END AS ex1, CASE WHEN flip THEN 68 - s1.end_y ELSE s1.end_y END AS ey1,
    CASE WHEN flip THEN 105 - s2.end_x ELSE s2.end_x END AS ex2, CASE WHEN flip THEN 68 - s2.end_y ELSE s2.end_y END AS ey2
  FROM t
)
SELECT game_id, action_id,
  s1.team_id = team_id AS team_a1, time_seconds - s1.time_seconds AS time_delta_1,
  ex1 - sx0 AS dx_a01, ey1 - sy0 AS dy_a01, sqrt((ex1 - sx0) * (ex1 - sx0) + (ey1 - sy0) * (ey1 - sy0)) AS mov_a01,
  s2.team_id = team_id AS team_a2, time_seconds - s2.time_seconds AS time_delta_2,
  ex2 - sx0 AS dx_a02, ey2 - sy0 AS dy_a02, sqrt((ex2 - sx0) * (ex2 - sx0) + (ey2 - sy0) * (ey2 - sy0)) AS mov_a02
FROM m"""


def location_polar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location, movement, polar and time features of the current action, mirrored."""
    st = _states(spark, data_dir, 1)
    cols = feat.startlocation(1) + feat.endlocation(1) + feat.movement(1) + feat.startpolar(1) \
        + feat.endpolar(1) + feat.time(1)
    out = st.select("game_id", "action_id", *cols)
    names = ["start_x", "start_y", "end_x", "end_y", "dx", "dy", "movement", "start_dist_to_goal",
             "start_angle_to_goal", "end_dist_to_goal", "end_angle_to_goal", "period_id", "time_seconds",
             "time_seconds_overall"]
    return out.select("game_id", "action_id", *[F.col(f"{n}_a0").alias(n) for n in names])


LOCATION_POLAR_FEATURES_SQL = STATE_SQL_PREFIX + """,
m AS (
  SELECT game_id, action_id, period_id, time_seconds,
    CASE WHEN flip THEN 105 - start_x ELSE start_x END AS sx, CASE WHEN flip THEN 68 - start_y ELSE start_y END AS sy,
    CASE WHEN flip THEN 105 - end_x ELSE end_x END AS ex, CASE WHEN flip THEN 68 - end_y ELSE end_y END AS ey
  FROM t
)
SELECT game_id, action_id, sx AS start_x, sy AS start_y, ex AS end_x, ey AS end_y, ex - sx AS dx, ey - sy AS dy,
  sqrt((ex - sx) * (ex - sx) + (ey - sy) * (ey - sy)) AS movement,
  sqrt(abs(105 - sx) * abs(105 - sx) + abs(34 - sy) * abs(34 - sy)) AS start_dist_to_goal,
  atan2(abs(34 - sy), abs(105 - sx)) AS start_angle_to_goal,
  sqrt(abs(105 - ex) * abs(105 - ex) + abs(34 - ey) * abs(34 - ey)) AS end_dist_to_goal,
  atan2(abs(34 - ey), abs(105 - ex)) AS end_angle_to_goal,
  period_id, time_seconds, 2700 * (period_id - 1) + time_seconds AS time_seconds_overall
FROM m"""


def indicator_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body-part and result names and indicators of the current action."""
    acts = T.read_actions(spark, data_dir, by_game=False)
    st = acts.select("game_id", "action_id", F.col("bodypart_id").alias("bodypart_id_a0"),
                     F.col("result_id").alias("result_id_a0"))
    return st.select("game_id", "action_id", *feat.bodypart(1), *feat.bodypart_onehot(1), *feat.result(1),
                     *feat.result_onehot(1))


INDICATOR_FEATURES_SQL = f"""
WITH a AS (SELECT DISTINCT game_id, action_id, bodypart_id, result_id FROM actions)
SELECT game_id, action_id,
  CASE WHEN bodypart_id IN (0, 4, 5) THEN 'foot' WHEN bodypart_id = 1 THEN 'head' WHEN bodypart_id = 2 THEN 'other'
       WHEN bodypart_id = 3 THEN 'head/other' END AS bodypart_name_a0,
  coalesce(bodypart_id IN (0, 4, 5), false) AS bodypart_foot_a0, coalesce(bodypart_id = 1, false) AS bodypart_head_a0,
  coalesce(bodypart_id = 2, false) AS bodypart_other_a0, coalesce(bodypart_id IN (1, 2, 3), false) AS bodypart_head_other_a0,
  {vocab.sql_lookup(vocab.RESULTS, 'result_id')} AS result_a0,
  coalesce(result_id = 0, false) AS result_fail_a0, coalesce(result_id = 1, false) AS result_success_a0,
  coalesce(result_id = 2, false) AS result_offside_a0, coalesce(result_id = 3, false) AS result_owngoal_a0,
  coalesce(result_id = 4, false) AS result_yellow_card_a0, coalesce(result_id = 5, false) AS result_red_card_a0
FROM a"""


def running_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals for and against the acting team before each action of its game."""
    rs = gamestate.running_score(T.read_actions(spark, data_dir))
    return rs.select("game_id", "action_id", "team_id", "goalscore_team", "goalscore_opponent", "goalscore_diff")


RUNNING_SCORE_SQL = """
WITH a AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY game_id, action_id ORDER BY game_id) = 1),
f AS (
  SELECT *, min(team_id) OVER (PARTITION BY game_id) AS side_a,
    CASE WHEN type_id IN (11, 12, 13) AND result_id = 1 THEN 1 ELSE 0 END AS own_goal_for,
    CASE WHEN result_id = 3 THEN 1 ELSE 0 END AS other_goal_for
  FROM a
),
s AS (
  SELECT *, CASE WHEN team_id = side_a THEN own_goal_for ELSE other_goal_for END AS ga,
            CASE WHEN team_id = side_a THEN other_goal_for ELSE own_goal_for END AS gb
  FROM f
),
c AS (
  SELECT *, coalesce(sum(ga) OVER w, 0) AS ca, coalesce(sum(gb) OVER w, 0) AS cb FROM s
  WINDOW w AS (PARTITION BY game_id ORDER BY period_id, action_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT game_id, action_id, team_id,
  CAST(CASE WHEN team_id = side_a THEN ca ELSE cb END AS INTEGER) AS goalscore_team,
  CAST(CASE WHEN team_id = side_a THEN cb ELSE ca END AS INTEGER) AS goalscore_opponent,
  CAST(CASE WHEN team_id = side_a THEN ca - cb ELSE cb - ca END AS INTEGER) AS goalscore_diff
FROM c"""


def vaep_labels(spark: SparkSession, data_dir: str, horizon: int = 10) -> DataFrame:
    """Whether the acting team scores, or concedes, within this and the next
    nine actions of the game, and whether the action is a scoring shot."""
    lab = gamestate.vaep_labels(T.read_actions(spark, data_dir), horizon=horizon)
    return lab.select("game_id", "action_id", "scores", "concedes", "goal_from_shot")


VAEP_LABELS_SQL = RUNNING_SCORE_SQL.split("c AS (")[0] + """c AS (
  SELECT *, max(ga) OVER w = 1 AS fa, max(gb) OVER w = 1 AS fb FROM s
  WINDOW w AS (PARTITION BY game_id ORDER BY period_id, action_id ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
)
SELECT game_id, action_id, CASE WHEN team_id = side_a THEN fa ELSE fb END AS scores,
  CASE WHEN team_id = side_a THEN fb ELSE fa END AS concedes,
  coalesce(type_id IN (11, 12, 13) AND result_id = 1, false) AS goal_from_shot
FROM c"""


def override_result_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result features of the current action forced to success or failure, with
    the running score kept as played."""
    rs = gamestate.running_score(T.read_actions(spark, data_dir))
    forced = gamestate.with_scenarios(rs, ("success", "fail")).withColumn("result_id_a0", F.col("result_id"))
    return forced.select("scenario", "game_id", "action_id", *feat.result(1), *feat.result_onehot(1),
                         "goalscore_team", "goalscore_opponent", "goalscore_diff")


OVERRIDE_RESULT_FEATURES_SQL = "WITH rs AS (" + RUNNING_SCORE_SQL + """)
SELECT f.scenario, game_id, action_id, f.scenario AS result_a0,
  f.scenario = 'fail' AS result_fail_a0, f.scenario = 'success' AS result_success_a0,
  false AS result_offside_a0, false AS result_owngoal_a0, false AS result_yellow_card_a0, false AS result_red_card_a0,
  goalscore_team, goalscore_opponent, goalscore_diff
FROM rs CROSS JOIN (VALUES ('success'), ('fail')) AS f(scenario)"""


def build_features(spark: SparkSession, data_dir: str, nb_states: int = 1) -> DataFrame:
    """The sixteen default game-state features for every action (one state)."""
    st = feat.states_for_features(T.read_actions(spark, data_dir), T.read_games(spark, data_dir), nb_states)
    return feat.build_features(st, feat.DEFAULT_FEATURES, nb_states)
