"""Jobs that derive per-action columns and small action summaries.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; ``*_SQL``
constants state the same result in SQL for the tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import clock
from touchline.functions import geometry as geo
from touchline.functions import vocab
from touchline.operators import features, gamestate
from touchline.operators.ordered import rank_rows
from touchline.sources import tables as T

DISTINCT_ACTIONS_SQL = """a AS (
  SELECT game_id, action_id, original_event_id, period_id, time_seconds, team_id, player_id,
         start_x, start_y, end_x, end_y, type_id, result_id, bodypart_id,
         CASE WHEN isnan(xg) THEN NULL ELSE xg END AS xg
  FROM actions QUALIFY row_number() OVER (PARTITION BY game_id, action_id ORDER BY game_id) = 1
)"""


def _actions(spark: SparkSession, d: str, by_game: bool = False, where=None) -> DataFrame:
    return T.read_actions(spark, d, by_game=by_game, where=where)


def plain_shots():
    return F.col("type_id") == 11


def plain_goals():
    return (F.col("type_id") == 11) & (F.col("result_id") == 1)


def action_geometry_of(actions: DataFrame) -> DataFrame:
    side = geo.goal_side()
    return actions.select(
        "game_id", "action_id", geo.action_distance().alias("action_distance"), side.alias("goal_side"),
        geo.distance_to_goal(side=side).alias("distance_to_goal"),
        geo.shot_angle_centered(side=side).alias("shot_angle_centered"))


def action_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action length, goal side of the start point, goal distance from the end
    point and the centred angle of plain shots, as the success model uses them."""
    return action_geometry_of(_actions(spark, data_dir))


ACTION_GEOMETRY_SQL = "WITH " + DISTINCT_ACTIONS_SQL + """,
s AS (SELECT *, CASE WHEN start_x < 52.5 THEN 'left' ELSE 'right' END AS goal_side FROM a)
SELECT game_id, action_id,
       sqrt((end_x - start_x) * (end_x - start_x) + (end_y - start_y) * (end_y - start_y)) AS action_distance,
       goal_side,
       CASE WHEN goal_side = 'left' THEN sqrt(end_x * end_x + (end_y - 34) * (end_y - 34))
            ELSE sqrt((end_x - 105) * (end_x - 105) + (end_y - 34) * (end_y - 34)) END AS distance_to_goal,
       CASE WHEN type_id = 11 THEN degrees(atan2(34 - start_y, CASE WHEN goal_side = 'right' THEN 105 - start_x ELSE start_x END)) END AS shot_angle_centered
FROM s"""


def match_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match minute, fifteen-minute phase and '<m>m<s>s' clock label per action."""
    acts = _actions(spark, data_dir).withColumn("minute", clock.match_minute())
    return acts.select("game_id", "action_id", "minute", clock.match_phase().alias("phase"),
                       clock.clock_label().alias("clock"))


MATCH_CLOCK_SQL = "WITH " + DISTINCT_ACTIONS_SQL + """,
m AS (SELECT *, CAST(45 * (period_id - 1) + floor(time_seconds / 60) AS INTEGER) AS minute FROM a)
SELECT game_id, action_id, minute,
       CASE WHEN minute > 0 AND minute <= 15 THEN '0-15' WHEN minute > 15 AND minute <= 30 THEN '16-30'
            WHEN minute > 30 AND minute <= 45 THEN '31-45' WHEN minute > 45 AND minute <= 60 THEN '46-60'
            WHEN minute > 60 AND minute <= 75 THEN '61-75' WHEN minute > 75 AND minute <= 90 THEN '76-90'
            WHEN minute > 90 AND minute <= 120 THEN '91+' END AS phase,
       CAST(CAST(floor(time_seconds / 60) AS BIGINT) AS VARCHAR) || 'm' ||
       CAST(CAST(floor(time_seconds) AS BIGINT) % 60 AS VARCHAR) || 's' AS clock
FROM m"""

# Set-piece names as the reports list them; only corner_crossed, corner_short
# and throw_in occur in the action type vocabulary.
SET_PIECE_NAMES = ["free_kick_crossed", "free_kick_short", "corner_crossed", "corner_short", "throw_in",
                   "goal_kick", "penalty", "kick_off"]


def situation_of(actions: DataFrame, set_pieces: Sequence[str] = tuple(SET_PIECE_NAMES)) -> DataFrame:
    tn = vocab.type_name()
    return actions.select(
        "game_id", "action_id", tn.alias("type_name"),
        F.when(tn.isin(*set_pieces), F.lit("standard")).otherwise(F.lit("open_play")).alias("situation"),
        F.when(F.col("result_id") == 1, F.lit("success")).otherwise(F.lit("other")).alias("outcome"))


def situation_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set piece ('standard') or open play, and success or not, per action."""
    return situation_of(_actions(spark, data_dir))


SITUATION_TYPE_SQL = "WITH " + DISTINCT_ACTIONS_SQL + f"""
SELECT game_id, action_id, {vocab.sql_lookup(vocab.ACTION_TYPES, 'type_id')} AS type_name,
       CASE WHEN {vocab.sql_lookup(vocab.ACTION_TYPES, 'type_id')} IN ('corner_crossed', 'corner_short', 'throw_in')
            THEN 'standard' ELSE 'open_play' END AS situation,
       CASE WHEN result_id = 1 THEN 'success' ELSE 'other' END AS outcome
FROM a"""


def shot_features_of(actions: DataFrame, shot_type: int = 11,
                     set_pieces: Sequence[str] = tuple(SET_PIECE_NAMES)) -> DataFrame:
    """Shots with distance and opening angle to the right-hand goal, minute,
    goal flag and set-piece flag."""
    shots = actions.where(F.col("type_id") == shot_type)
    dist = geo.length(F.col("start_x") - geo.PITCH_LENGTH, F.col("start_y") - geo.GOAL_Y)
    return shots.select(
        "game_id", "action_id", dist.alias("dist_to_goal"),
        F.atan2(F.lit(geo.HALF_GOAL_WIDTH), dist).alias("angle"),
        clock.match_minute().alias("minute"),
        features.binary_outcome().alias("is_goal"),
        F.when(vocab.type_name().isin(*set_pieces), F.lit(1)).otherwise(F.lit(0)).alias("is_standard"))


def shot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return shot_features_of(_actions(spark, data_dir, where=plain_shots()))


SHOT_FEATURES_SQL = "WITH " + DISTINCT_ACTIONS_SQL + """,
s AS (SELECT *, sqrt((start_x - 105) * (start_x - 105) + (start_y - 34) * (start_y - 34)) AS dist_to_goal
      FROM a WHERE type_id = 11)
SELECT game_id, action_id, dist_to_goal, atan2(3.66e0, dist_to_goal) AS angle,
       CAST(45 * (period_id - 1) + floor(time_seconds / 60) AS INTEGER) AS minute,
       CASE WHEN result_id = 1 THEN 1 ELSE 0 END AS is_goal, 0 AS is_standard
FROM s"""


def binary_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0/1 success label: 1 only for result 1."""
    return _actions(spark, data_dir).select("game_id", "action_id", "result_id",
                                            features.binary_outcome().alias("is_success"))


BINARY_OUTCOME_SQL = "WITH " + DISTINCT_ACTIONS_SQL + """
SELECT game_id, action_id, result_id, CASE WHEN result_id = 1 THEN 1 ELSE 0 END AS is_success FROM a"""


def success_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The success model's input: features, names, filled numbers and the label."""
    return features.success_model_frame(_actions(spark, data_dir))


SUCCESS_MODEL_FRAME_SQL = "WITH " + DISTINCT_ACTIONS_SQL + f""",
s AS (SELECT *, CASE WHEN start_x < 52.5 THEN 'left' ELSE 'right' END AS goal_side FROM a)
SELECT game_id, action_id, start_x, start_y, end_x, end_y, time_seconds,
       sqrt((end_x - start_x) * (end_x - start_x) + (end_y - start_y) * (end_y - start_y)) AS action_distance,
       coalesce(CASE WHEN type_id = 11 THEN degrees(atan2(34 - start_y, CASE WHEN goal_side = 'right' THEN 105 - start_x ELSE start_x END)) END, 999e0) AS shot_angle_centered,
       CASE WHEN goal_side = 'left' THEN sqrt(end_x * end_x + (end_y - 34) * (end_y - 34))
            ELSE sqrt((end_x - 105) * (end_x - 105) + (end_y - 34) * (end_y - 34)) END AS distance_to_goal,
       {vocab.sql_lookup(vocab.ACTION_TYPES, 'type_id')} AS type_name,
       {vocab.sql_lookup(vocab.BODYPARTS, 'bodypart_id')} AS bodypart_name,
       coalesce(xg, 0e0) AS xg, CASE WHEN result_id = 1 THEN 1 ELSE 0 END AS is_success
FROM s"""


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per (type, result) with shares within the type and overall.

    The grouped table is bounded by the vocabularies, so the windows over it are tiny.
    """
    counts = _actions(spark, data_dir).groupBy("type_id", "result_id").agg(F.count(F.lit(1)).alias("n"))
    by_type = F.sum("n").over(Window.partitionBy("type_id"))
    overall = F.sum("n").over(Window.partitionBy())
    return counts.select("type_id", "result_id", "n", (F.col("n") / by_type).alias("share_of_type"),
                         (F.col("n") / overall).alias("share_of_all"))


OUTCOME_DISTRIBUTION_SQL = "WITH " + DISTINCT_ACTIONS_SQL + """,
c AS (SELECT type_id, result_id, count(*) AS n FROM a GROUP BY type_id, result_id)
SELECT type_id, result_id, n, n / sum(n) OVER (PARTITION BY type_id) AS share_of_type,
       n / sum(n) OVER () AS share_of_all FROM c"""


def _missing(col: str, dtype: str):
    miss = F.col(col).isNull()
    if dtype in ("double", "float"):
        miss = miss | F.isnan(col)
    return miss


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, missing values (NULL, or NaN in doubles) per column and the
    number of games of the stored action table, copies included; one scan."""
    acts = T.read_table(spark, data_dir, "actions")
    types = dict(acts.dtypes)
    # per game first (combined map-side), then summed: the number of games is
    # the number of groups, so no distinct aggregate has to expand the rows
    per_game = acts.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(_missing(c, types[c])).alias(f"m_{c}") for c in acts.columns])
    stats = per_game.agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_g"),
                         *[F.sum(f"m_{c}").alias(f"m_{c}") for c in acts.columns])
    pairs = ", ".join(f"'{c}', `m_{c}`" for c in acts.columns)
    long = stats.selectExpr("_n", "_g", f"stack({len(acts.columns)}, {pairs}) AS (column_name, n_missing)")
    return long.select("column_name", F.col("_n").alias("n_rows"), F.col("n_missing").cast("long"),
                       F.col("_g").cast("long").alias("n_distinct_games"))


def rows_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored action rows holding at least one missing value."""
    acts = T.read_table(spark, data_dir, "actions")
    types = dict(acts.dtypes)
    cond = None
    for c in acts.columns:
        m = _missing(c, types[c])
        cond = m if cond is None else (cond | m)
    return acts.where(cond)


PROFILE_TABLE_SQL = """
WITH s AS (
  SELECT count(*) AS n_rows, count(DISTINCT game_id) AS g,
    count(*) FILTER (WHERE game_id IS NULL) AS game_id, count(*) FILTER (WHERE action_id IS NULL) AS action_id,
    count(*) FILTER (WHERE original_event_id IS NULL) AS original_event_id,
    count(*) FILTER (WHERE period_id IS NULL) AS period_id,
    count(*) FILTER (WHERE time_seconds IS NULL OR isnan(time_seconds)) AS time_seconds,
    count(*) FILTER (WHERE team_id IS NULL) AS team_id, count(*) FILTER (WHERE player_id IS NULL) AS player_id,
    count(*) FILTER (WHERE start_x IS NULL OR isnan(start_x)) AS start_x,
    count(*) FILTER (WHERE start_y IS NULL OR isnan(start_y)) AS start_y,
    count(*) FILTER (WHERE end_x IS NULL OR isnan(end_x)) AS end_x,
    count(*) FILTER (WHERE end_y IS NULL OR isnan(end_y)) AS end_y,
    count(*) FILTER (WHERE type_id IS NULL) AS type_id, count(*) FILTER (WHERE result_id IS NULL) AS result_id,
    count(*) FILTER (WHERE bodypart_id IS NULL) AS bodypart_id,
    count(*) FILTER (WHERE xg IS NULL OR isnan(xg)) AS xg
  FROM actions
)
SELECT column_name, n_rows, n_missing, g AS n_distinct_games FROM s
UNPIVOT (n_missing FOR column_name IN (game_id, action_id, original_event_id, period_id, time_seconds, team_id,
         player_id, start_x, start_y, end_x, end_y, type_id, result_id, bodypart_id, xg))"""


def location_grid(spark: SparkSession, data_dir: str, cell_x: float = 5.0, cell_y: float = 4.0,
                  max_x_bin: int = 20, max_y_bin: int = 16) -> DataFrame:
    """Start points binned into a pitch grid with counts and success rate."""
    acts = _actions(spark, data_dir)
    xb = F.least(F.greatest(F.floor(F.col("start_x") / cell_x), F.lit(0)), F.lit(max_x_bin)).cast("int")
    yb = F.least(F.greatest(F.floor(F.col("start_y") / cell_y), F.lit(0)), F.lit(max_y_bin)).cast("int")
    return acts.groupBy(xb.alias("x_bin"), yb.alias("y_bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(features.binary_outcome().cast("double")).alias("success_rate"))


LOCATION_GRID_SQL = "WITH " + DISTINCT_ACTIONS_SQL + """
SELECT CAST(least(greatest(floor(start_x / 5), 0), 20) AS INTEGER) AS x_bin,
       CAST(least(greatest(floor(start_y / 4), 0), 16) AS INTEGER) AS y_bin,
       count(*) AS n, avg(CASE WHEN result_id = 1 THEN 1e0 ELSE 0e0 END) AS success_rate
FROM a GROUP BY 1, 2"""


def _goals(actions: DataFrame, goal_types: Sequence[int] = (11,)) -> DataFrame:
    return actions.where(F.col("type_id").isin(*goal_types) & (F.col("result_id") == 1))


def goals_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals per fifteen-minute phase, 0 for an empty phase."""
    goals = _goals(_actions(spark, data_dir, where=plain_goals())).withColumn("minute", clock.match_minute())
    counts = goals.groupBy(clock.match_phase().alias("phase")).agg(F.count(F.lit(1)).alias("goals"))
    phases = spark.createDataFrame([(p, i + 1) for i, p in enumerate(clock.PHASE_LABELS)],
                                   "phase string, phase_order int")
    return phases.join(counts, "phase", "left").select(
        "phase", "phase_order", F.coalesce(F.col("goals"), F.lit(0)).cast("long").alias("goals"))


GOALS_BY_PHASE_SQL = "WITH " + DISTINCT_ACTIONS_SQL + """,
m AS (SELECT CAST(45 * (period_id - 1) + floor(time_seconds / 60) AS INTEGER) AS minute FROM a
      WHERE type_id = 11 AND result_id = 1),
p AS (SELECT * FROM (VALUES ('0-15', 1, 0, 15), ('16-30', 2, 15, 30), ('31-45', 3, 30, 45), ('46-60', 4, 45, 60),
                            ('61-75', 5, 60, 75), ('76-90', 6, 75, 90), ('91+', 7, 90, 120)) AS t(phase, phase_order, lo, hi))
SELECT p.phase, CAST(p.phase_order AS INTEGER) AS phase_order, count(m.minute) AS goals
FROM p LEFT JOIN m ON m.minute > p.lo AND m.minute <= p.hi GROUP BY p.phase, p.phase_order"""


def action_before_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types of the action (same game, action id one lower) before each goal, ranked."""
    acts = _actions(spark, data_dir)
    goals = _goals(acts).select("game_id", (F.col("action_id") - 1).alias("action_id"))
    prev = acts.select("game_id", "action_id", "type_id").join(goals, ["game_id", "action_id"])
    counts = prev.groupBy("type_id").agg(F.count(F.lit(1)).alias("n_goals"))
    ranked = rank_rows(counts, [F.col("n_goals").desc(), F.col("type_id")])
    return ranked.select("type_id", vocab.type_name().alias("type_name"), "n_goals", "rank")


ACTION_BEFORE_GOAL_SQL = "WITH " + DISTINCT_ACTIONS_SQL + f""",
g AS (SELECT game_id, action_id FROM a WHERE type_id = 11 AND result_id = 1),
c AS (SELECT p.type_id, count(*) AS n_goals FROM g JOIN a p ON p.game_id = g.game_id AND p.action_id = g.action_id - 1
      GROUP BY p.type_id)
SELECT type_id, {vocab.sql_lookup(vocab.ACTION_TYPES, 'type_id')} AS type_name, n_goals,
       CAST(row_number() OVER (ORDER BY n_goals DESC, type_id) AS INTEGER) AS rank FROM c"""


def goal_buildup(spark: SparkSession, data_dir: str, nth: int = 3, offsets: Sequence[int] = (0, -4, -2, -1)) -> DataFrame:
    """The nth goal of every game and the actions ``offsets`` before it.

    One pass per game: a running count numbers the goals, a game-wide window
    carries the nth goal's action id to every row, and the rows at the wanted
    offsets are kept, so the actions are read and shuffled once.
    """
    acts = _actions(spark, data_dir, by_game=True)
    is_goal = F.coalesce((F.col("type_id") == 11) & (F.col("result_id") == 1), F.lit(False))
    ordered = Window.partitionBy("game_id").orderBy("period_id", "action_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    numbered = acts.withColumn("_k", F.sum(is_goal.cast("int")).over(ordered))
    chosen = F.min(F.when(is_goal & (F.col("_k") == nth), F.col("action_id"))).over(Window.partitionBy("game_id"))
    rows = (numbered.withColumn("goal_action_id", chosen)
            .withColumn("offset", (F.col("action_id") - F.col("goal_action_id")).cast("int"))
            .where(F.col("offset").isin(*offsets)))
    return rows.select("game_id", "offset", "goal_action_id", "action_id", "period_id", "time_seconds",
                       "team_id", "player_id", "type_id", clock.clock_label().alias("clock"))


GOAL_BUILDUP_SQL = "WITH " + DISTINCT_ACTIONS_SQL + """,
g AS (SELECT game_id, action_id AS goal_action_id FROM a WHERE type_id = 11 AND result_id = 1
      QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY period_id, action_id) = 3),
o AS (SELECT * FROM (VALUES (0), (-4), (-2), (-1)) AS t("offset"))
SELECT g.game_id, CAST(o."offset" AS INTEGER) AS "offset", g.goal_action_id, a.action_id, a.period_id, a.time_seconds,
       a.team_id, a.player_id, a.type_id,
       CAST(CAST(floor(a.time_seconds / 60) AS BIGINT) AS VARCHAR) || 'm' ||
       CAST(CAST(floor(a.time_seconds) AS BIGINT) % 60 AS VARCHAR) || 's' AS clock
FROM g CROSS JOIN o JOIN a ON a.game_id = g.game_id AND a.action_id = g.goal_action_id + o."offset\""""


def find_goals(spark: SparkSession, data_dir: str, game_id: int | None = None,
               player_id: int | None = None) -> DataFrame:
    """Goals from plain shots, optionally for one game or one player."""
    goals = _goals(_actions(spark, data_dir, where=plain_goals()))
    if game_id is not None:
        goals = goals.where(F.col("game_id") == game_id)
    if player_id is not None:
        goals = goals.where(F.col("player_id") == player_id)
    return goals.select("game_id", "action_id", "period_id", "time_seconds", "team_id", "player_id", "xg")


FIND_GOALS_SQL = "WITH " + DISTINCT_ACTIONS_SQL + """
SELECT game_id, action_id, period_id, time_seconds, team_id, player_id, xg FROM a
WHERE type_id = 11 AND result_id = 1"""


def counterfactual_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each action as played, with every result forced to success, and to failure."""
    sc = gamestate.with_scenarios(_actions(spark, data_dir, by_game=True))
    return sc.select("scenario", "game_id", "action_id", "period_id", "team_id", "type_id", "result_id",
                     "start_x", "end_x")


COUNTERFACTUAL_RESULTS_SQL = "WITH " + DISTINCT_ACTIONS_SQL + """
SELECT s.scenario, game_id, action_id, period_id, team_id, type_id,
       CAST(CASE s.scenario WHEN 'success' THEN 1 WHEN 'fail' THEN 0 ELSE result_id END AS INTEGER) AS result_id,
       start_x, end_x
FROM a CROSS JOIN (VALUES ('actual'), ('success'), ('fail')) AS s(scenario)"""


def restrict_to_split(spark: SparkSession, data_dir: str, max_game_day: int = 19) -> DataFrame:
    """Actions of the games with game_day <= max_game_day ('in') and all others ('out').

    One left join against the chosen game ids tags every action, so the
    actions are read once for both modes (``operators.splits.restrict`` keeps
    one side only).
    """
    acts = _actions(spark, data_dir).select("game_id", "action_id")
    chosen = (T.read_games(spark, data_dir).where(F.col("game_day") <= max_game_day)
              .select("game_id").distinct().withColumn("_in", F.lit(True)))
    tagged = acts.join(chosen, "game_id", "left")
    mode = F.when(F.col("_in"), F.lit("in")).otherwise(F.lit("out"))
    return tagged.select(mode.alias("mode"), "game_id", "action_id")


RESTRICT_TO_SPLIT_SQL = """
WITH a AS (SELECT DISTINCT game_id, action_id FROM actions),
s AS (SELECT DISTINCT game_id FROM games WHERE game_day <= 19)
SELECT CASE WHEN a.game_id IN (SELECT game_id FROM s) THEN 'in' ELSE 'out' END AS mode, game_id, action_id FROM a"""
