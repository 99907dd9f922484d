"""Player, position, team and game reports built on valued actions.

The central table is the action report: one row per action with its value as
played, its value under forced success and forced failure, a success
probability, and the risk-adjusted value

    vaep_adjusted = p_success * offensive_value(success)
                    + (1 - p_success) * defensive_value(fail)

Aggregations group by player, type and position with map-side partial
aggregation, so a player or club holding a large share of the rows does not
end up in one task with all its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import geometry as geo
from touchline.functions.clock import goal_caption, match_minute
from touchline.functions.vocab import type_name
from touchline.operators.ordered import rank_rows
from touchline.operators.valuation import scenario_wide
from touchline.session import checkpoint_root

REPORT_TYPES = {0: "pass", 1: "cross", 21: "dribble", 11: "shot"}
POSITION_WORDS = ("back", "midfield", "forward")


def action_report(values: DataFrame, player_games: DataFrame, games: DataFrame,
                  action_cols: Sequence[str] = ("player_id", "team_id", "type_id", "result_id", "xg", "p_success"),
                  extra_cols: Sequence[str] = ()) -> DataFrame:
    """One row per action from long scenario values (scenario actual, success, fail).

    ``values`` carries the action columns, ``p_success`` and the three value
    columns per scenario. Line-up data comes from ``player_games`` on
    (game_id, player_id, team_id), competition from ``games``.
    """
    keep = [c for c in (*action_cols, *extra_cols) if c in values.columns]
    wide = scenario_wide(values, ["offensive_value", "defensive_value", "vaep_value"], keep_actual=keep)
    lineup = (player_games.dropDuplicates(["game_id", "player_id"])
              .select("game_id", "player_id", "team_id", "starting_position_name", "minutes_played"))
    comp = games.select("game_id", "competition_id").dropDuplicates(["game_id"])
    rep = (wide.join(lineup, ["game_id", "player_id", "team_id"], "left")
               .join(comp, "game_id", "left"))
    ps = F.col("p_success")
    adj_off = ps * F.col("offensive_value_success")
    adj_def = (1 - ps) * F.col("defensive_value_fail")
    return rep.select(
        "game_id", "action_id", "competition_id", "player_id", "team_id", "type_id", "result_id",
        "starting_position_name", "minutes_played", "xg", "p_success",
        F.col("vaep_value_actual").alias("vaep"),
        F.col("offensive_value_actual").alias("vaep_offensive"),
        F.col("defensive_value_actual").alias("vaep_defensive"),
        F.col("offensive_value_success").alias("vaep_success_off"),
        F.col("defensive_value_fail").alias("vaep_fail_def"),
        (adj_off + adj_def).alias("vaep_adjusted"),
        adj_off.alias("vaep_adjusted_offensive"),
        adj_def.alias("vaep_adjusted_defensive"),
        (adj_off - F.col("offensive_value_actual")).alias("diff_vaep_adjusted_offensive"),
        (adj_def - F.col("defensive_value_actual")).alias("diff_vaep_adjusted_defensive"),
        *[c for c in extra_cols if c in values.columns],
    )


def minutes_from_lineups(player_games: DataFrame) -> DataFrame:
    """Per player: total minutes, appearances and starts over distinct appearances."""
    pg = player_games.dropDuplicates(["game_id", "player_id"])
    return pg.groupBy("player_id").agg(
        F.sum("minutes_played").cast("long").alias("total_minutes_played"),
        F.count(F.lit(1)).alias("n_appearances"),
        F.count_if(F.col("is_starter")).alias("n_starts"),
    )


def minutes_from_actions(actions: DataFrame, player_games: DataFrame) -> DataFrame:
    """Per player with actions: games with an action, and the sum over those games
    of the largest line-up minutes matched on (game, player, team)."""
    lineup = (player_games.dropDuplicates(["game_id", "player_id"])
              .select("game_id", "player_id", "team_id", "minutes_played"))
    acts = actions.where(F.col("player_id").isNotNull()).select("game_id", "player_id", "team_id")
    per_team = acts.groupBy("game_id", "player_id", "team_id").agg(F.count(F.lit(1)).alias("_n"))
    per_game = (per_team.join(lineup, ["game_id", "player_id", "team_id"], "left")
                .groupBy("player_id", "game_id").agg(F.max("minutes_played").alias("_m")))
    return per_game.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("season_minutes"),
    )


def minutes_from_report(report: DataFrame) -> DataFrame:
    """``minutes_from_actions`` computed from the action report, which already
    carries each action's line-up minutes: per player, the largest minutes per
    game with an action, summed."""
    per_game = (report.where(F.col("player_id").isNotNull())
                .groupBy("player_id", "game_id").agg(F.max("minutes_played").alias("_m")))
    return per_game.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("season_minutes"),
    )


def modal(col: str):
    """Most frequent non-NULL value, ties to the lowest; NULL when none."""
    return F.mode(F.col(col), True)


def scorer_table(report: DataFrame, season_minutes: DataFrame,
                 goal_types: Sequence[int] = (11,)) -> DataFrame:
    """Per goal scorer, over goal rows only: modal position, goals, xG and values."""
    goals = report.where(F.col("type_id").isin(*goal_types) & (F.col("result_id") == 1)
                         & F.col("player_id").isNotNull())
    agg = goals.groupBy("player_id").agg(
        modal("starting_position_name").alias("position"),
        F.count(F.lit(1)).alias("goals"),
        F.coalesce(F.sum("xg"), F.lit(0.0)).alias("xg_sum"),
        F.avg("xg").alias("xg_mean"),
        F.sum("vaep").alias("vaep_sum"),
        F.avg("vaep").alias("vaep_mean"),
        F.sum("vaep_offensive").alias("vaep_offensive_sum"),
        F.sum("vaep_defensive").alias("vaep_defensive_sum"),
        F.sum("vaep_adjusted").alias("vaep_adjusted_sum"),
        F.avg("vaep_adjusted").alias("vaep_adjusted_mean"),
        F.sum("vaep_adjusted_offensive").alias("vaep_adjusted_offensive_sum"),
        F.sum("vaep_adjusted_defensive").alias("vaep_adjusted_defensive_sum"),
    )
    return agg.join(season_minutes.select("player_id", "season_minutes"), "player_id", "left")


def _named_types(report: DataFrame, types: Mapping[int, str]) -> DataFrame:
    arms = None
    for tid, name in types.items():
        arms = (F.when(F.col("type_id") == tid, F.lit(name)) if arms is None
                else arms.when(F.col("type_id") == tid, F.lit(name)))
    return (report.where(F.col("player_id").isNotNull() & F.col("type_id").isin(*types.keys()))
            .withColumn("type_name", arms))


def _type_stats(df: DataFrame, keys: Sequence[str], with_player_col: bool = True) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("n_actions"),
        F.coalesce(F.sum("xg"), F.lit(0.0)).alias("xg_sum"),
        F.avg("xg").alias("xg_mean"),
        F.avg("p_success").alias("p_success_mean"),
    ]
    if with_player_col:
        aggs.append(F.avg("p_success_with_player").alias("p_success_with_player_mean"))
    aggs += [
        F.sum("vaep").alias("vaep_sum"),
        F.sum("vaep_adjusted").alias("vaep_adjusted_sum"),
        F.sum("vaep_offensive").alias("vaep_offensive_sum"),
        F.sum("vaep_defensive").alias("vaep_defensive_sum"),
    ]
    return df.groupBy(*keys).agg(*aggs)


def player_profile(report: DataFrame) -> DataFrame:
    """Per player: club and position of the first action (lowest game, action id)
    and the modal position over all their rows."""
    rows = report.where(F.col("player_id").isNotNull())
    first = F.min_by(F.struct("team_id", "starting_position_name"), F.struct("game_id", "action_id"))
    return rows.groupBy("player_id").agg(
        first["team_id"].alias("first_team_id"),
        first["starting_position_name"].alias("first_position"),
        modal("starting_position_name").alias("modal_position"),
    )


def player_action_stats(report: DataFrame, lineup_minutes: DataFrame,
                        types: Mapping[int, str] = REPORT_TYPES) -> DataFrame:
    """Per player and action type: counts, xG, success probability and value sums,
    with season minutes, first club and positions."""
    stats = _type_stats(_named_types(report, types), ["player_id", "type_name"])
    mins = lineup_minutes.select("player_id", "total_minutes_played")
    return (stats.join(mins, "player_id", "left")
                 .join(player_profile(report), "player_id", "left"))


def position_groups(name_col: str = "starting_position_name",
                    words: Sequence[str] = POSITION_WORDS, exclude: str = "wing"):
    """Array of position groups of a position name: empty for names containing
    ``exclude`` (wing backs too), else one entry per matching word."""
    low = F.lower(F.col(name_col))
    parts = [F.when(low.contains(w), F.lit(w)) for w in words]
    groups = F.filter(F.array(*parts), lambda x: x.isNotNull())
    return F.when(F.col(name_col).isNull() | low.contains(exclude), F.array().cast("array<string>")).otherwise(groups)


def position_group_rows(player_games: DataFrame) -> DataFrame:
    """One row per appearance and position group (see ``position_groups``)."""
    pg = player_games.dropDuplicates(["game_id", "player_id"])
    return (pg.select("game_id", "player_id", "team_id", "starting_position_name",
                      F.explode(position_groups()).alias("position_group")))


def position_action_stats(report: DataFrame, lineup_minutes: DataFrame,
                          types: Mapping[int, str] = REPORT_TYPES) -> DataFrame:
    """player_action_stats within each position group of the row's starting position."""
    rows = _named_types(report, types).withColumn("position_group", F.explode(position_groups()))
    stats = _type_stats(rows, ["position_group", "player_id", "type_name"], with_player_col=False)
    mins = lineup_minutes.select("player_id", "total_minutes_played")
    return stats.join(mins, "player_id", "left").select(
        "position_group", "player_id", "type_name", "n_actions", "xg_sum", "p_success_mean",
        "vaep_sum", "vaep_adjusted_sum", "vaep_offensive_sum", "vaep_defensive_sum",
        "total_minutes_played")


def position_average_player(position_stats: DataFrame) -> DataFrame:
    """The average player of each position group and action type: means over
    players of their counts and value sums, and pooled value per 90 minutes."""
    return position_stats.groupBy("position_group", "type_name").agg(
        F.count(F.lit(1)).alias("n_players"),
        F.avg("n_actions").alias("n_actions_mean"),
        F.avg("vaep_sum").alias("vaep_sum_mean"),
        F.avg("vaep_adjusted_sum").alias("vaep_adjusted_sum_mean"),
        F.avg("p_success_mean").alias("p_success_mean"),
        F.try_divide(90 * F.sum("vaep_adjusted_sum"), F.sum("total_minutes_played")).alias("vaep_adjusted_per_90"),
    )


def player_leaderboard(position_stats: DataFrame) -> DataFrame:
    """Rank players by vaep_sum within (position_group, type_name), ties by player_id."""
    ranked = rank_rows(position_stats.select("position_group", "type_name", "player_id", "vaep_sum"),
                       [F.col("vaep_sum").desc(), F.col("player_id").asc()],
                       group_cols=["position_group", "type_name"])
    return ranked.select("position_group", "type_name", "player_id", "vaep_sum", "rank")


def per_90_stats(report: DataFrame, lineup_minutes: DataFrame) -> DataFrame:
    """Per player: action count, value totals per 90 minutes and mean success probability."""
    rows = report.where(F.col("player_id").isNotNull())
    agg = rows.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_actions"),
        F.sum("vaep").alias("vaep_total"),
        F.sum("vaep_adjusted").alias("vaep_adjusted_total"),
        F.avg("p_success").alias("p_success_mean"),
    )
    mins = lineup_minutes.select("player_id", F.col("total_minutes_played").alias("minutes"))
    out = agg.join(mins, "player_id", "left")
    per90 = lambda c: F.when(F.col("minutes") > 0, 90 * F.col(c) / F.col("minutes"))
    return out.select("player_id", "n_actions", "vaep_total", "vaep_adjusted_total", "p_success_mean",
                      "minutes", per90("vaep_total").alias("vaep_per_90"),
                      per90("vaep_adjusted_total").alias("vaep_adjusted_per_90"))


def pass_value_leaderboard(report: DataFrame, players: DataFrame, pass_types: Sequence[int] = (0,)) -> DataFrame:
    """Passers ranked by total risk-adjusted pass value (ties by player id)."""
    passes = report.where(F.col("type_id").isin(*pass_types) & F.col("player_id").isNotNull())
    agg = passes.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_passes"),
        F.sum("vaep_adjusted").alias("vaep_adjusted_total"),
    ).withColumn("vaep_adjusted_mean", F.col("vaep_adjusted_total") / F.col("n_passes"))
    names = players.select("player_id", "player_name").dropDuplicates(["player_id"])
    ranked = rank_rows(agg, [F.col("vaep_adjusted_total").desc(), F.col("player_id").asc()])
    return ranked.join(names, "player_id", "left").select(
        "player_id", "player_name", "n_passes", "vaep_adjusted_total", "vaep_adjusted_mean", "rank")


def team_game_value(values: DataFrame) -> DataFrame:
    """Total value per (scenario, game, team)."""
    return values.groupBy("scenario", "game_id", "team_id").agg(
        F.count(F.lit(1)).alias("n_actions"), F.sum("vaep_value").alias("vaep_total"))


def compare_games(values: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per game with both teams' totals under each scenario, to 2 places.

    Team 1 is the acting team whose name comes first (binary order, NULL names
    last, ties by team id); with one acting team the team 2 columns are NULL.
    """
    tot = team_game_value(values)
    wide = tot.groupBy("game_id", "team_id").agg(*[
        F.max(F.when(F.col("scenario") == s, F.col("vaep_total"))).alias(f"v_{s}")
        for s in ("actual", "success", "fail")])
    names = teams.select("team_id", "team_name").dropDuplicates(["team_id"])
    wide = wide.join(names, "team_id", "left")
    w = Window.partitionBy("game_id").orderBy(F.col("team_name").asc_nulls_last(), F.col("team_id"))
    wide = wide.withColumn("_k", F.row_number().over(w))
    pick = lambda k, c: F.max(F.when(F.col("_k") == k, F.col(c)))
    r2 = lambda c: F.bround(c, 2)
    return wide.groupBy("game_id").agg(
        pick(1, "team_name").alias("team_name_1"), pick(2, "team_name").alias("team_name_2"),
        r2(pick(1, "v_actual")).alias("vaep_1"), r2(pick(2, "v_actual")).alias("vaep_2"),
        r2(pick(1, "v_success")).alias("vaep_success_1"), r2(pick(2, "v_success")).alias("vaep_success_2"),
        r2(pick(1, "v_fail")).alias("vaep_fail_1"), r2(pick(2, "v_fail")).alias("vaep_fail_2"),
    )


def compare_action_types(values: DataFrame) -> DataFrame:
    """Mean value per action type under each scenario."""
    named = values.withColumn("type_name", type_name())
    mean = lambda s: F.avg(F.when(F.col("scenario") == s, F.col("vaep_value")))
    return named.where(F.col("type_name").isNotNull()).groupBy("type_name").agg(
        F.count_if(F.col("scenario") == "actual").alias("n_actions"),
        mean("actual").alias("vaep_actual_mean"),
        mean("success").alias("vaep_success_mean"),
        mean("fail").alias("vaep_fail_mean"),
    )


def compare_scenarios(values: DataFrame) -> DataFrame:
    """One row per action: type, real success flag and nine scenario values."""
    wide = scenario_wide(values, ["vaep_value", "offensive_value", "defensive_value"],
                         keep_actual=["type_id", "result_id"])
    cols = ["game_id", "action_id", "type_id",
            F.coalesce(F.col("result_id") == 1, F.lit(False)).alias("is_success")]
    for s in ("actual", "success", "fail"):
        cols += [F.col(f"vaep_value_{s}").alias(f"vaep_{s}"),
                 F.col(f"offensive_value_{s}").alias(f"off_{s}"),
                 F.col(f"defensive_value_{s}").alias(f"def_{s}")]
    return wide.select(*cols)


def first_actions(values: DataFrame, n: int = 200) -> DataFrame:
    """The first n actions by (game, period, time, action id) with scenario values.

    The limit is the feature: Spark plans it as a top-k per partition and a
    merge of n rows, never a full sort into one task.
    """
    wide = scenario_wide(values, ["vaep_value"], keep_actual=["type_id", "period_id", "time_seconds"])
    order = ["game_id", "period_id", "time_seconds", "action_id"]
    top = wide.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("row_no"), "game_id", "action_id",
                      type_name().alias("type_name"),
                      F.col("vaep_value_actual").alias("vaep_actual"),
                      F.col("vaep_value_success").alias("vaep_success"),
                      F.col("vaep_value_fail").alias("vaep_fail"))


def value_histogram(spark: SparkSession, df: DataFrame, col: str = "vaep_adjusted", bins: int = 20) -> DataFrame:
    """Equal-width histogram of ``col``; the maximum lands in the last bin.

    The values are checkpointed as one column, so the plan that produces them
    runs once; the two bounds are one scalar aggregate; counting runs per
    partition with a partial aggregation, and empty bins are filled from a
    range of bin ids.
    """
    # the bounds and the counts both read the values: keep one column, once
    checkpoint_root(spark)
    df = df.select(col).checkpoint()
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    ids = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return ids.select("bin", F.lit(None).cast("double").alias("bin_lo"),
                          F.lit(None).cast("double").alias("bin_hi"), F.lit(0).cast("long").alias("n"))
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    else:
        b = F.lit(1)
    counts = df.where(F.col(col).isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    out = ids.join(counts, "bin", "left")
    return out.select("bin",
                      (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
                      (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_hi"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


SCATTER_CHARTS = {
    "total": ("vaep_adjusted", "vaep"),
    "offensive": ("vaep_adjusted_offensive", "vaep_offensive"),
    "defensive": ("vaep_adjusted_defensive", "vaep_defensive"),
    "gain_offensive": ("p_success", "diff_vaep_adjusted_offensive"),
    "gain_defensive": ("p_success", "diff_vaep_adjusted_defensive"),
}


def value_scatter_grid(report: DataFrame, bins: int = 20, dribble_type: int = 21) -> DataFrame:
    """The value scatter charts as cells: count, mean success probability and success rate.

    Each chart is cut into ``bins`` x ``bins`` cells between its own extremes;
    the value charts come a second time without dribbles. Actions that lack a
    value of a chart are counted in a cell with a NULL bin. ``report`` is read
    twice, for the extremes and for the cells.
    """
    points = [F.struct(F.lit(chart).alias("chart"), F.lit(dribbles).alias("with_dribbles"), F.col(x).alias("x"), F.col(y).alias("y"))
              for chart, (x, y) in SCATTER_CHARTS.items() for dribbles in (True, False) if dribbles or x != "p_success"]
    covered = report.select("type_id", "result_id", "p_success", F.explode(F.array(*points)).alias("_p")).select(
        "type_id", "result_id", "p_success", "_p.*").where(
        F.col("with_dribbles") | ~F.col("type_id").eqNullSafe(F.lit(dribble_type)))
    chart = ["chart", "with_dribbles"]
    extremes = covered.groupBy(*chart).agg(*[f(a).alias(f"{a}_{n}") for a in "xy" for n, f in (("min", F.min), ("max", F.max))])
    placed = covered.join(F.broadcast(extremes), chart)  # one row per chart
    for a in "xy":
        low, width = F.col(f"{a}_min"), (F.col(f"{a}_max") - F.col(f"{a}_min")) / bins
        cell = F.when(width > 0, F.least(F.floor((F.col(a) - low) / width + 1e-9) + 1, F.lit(bins))).otherwise(1)
        placed = placed.withColumn(f"{a}_bin", F.when(F.col(a).isNotNull(), cell).cast("int")).withColumn(
            f"{a}_lo", low + (F.col(f"{a}_bin") - 1) * width)
    return placed.groupBy(*chart, "x_bin", "y_bin").agg(
        F.min("x_lo").alias("x_lo"), F.min("y_lo").alias("y_lo"), F.count("*").alias("n"), F.avg("p_success").alias("p_success_mean"),
        F.avg(F.coalesce((F.col("result_id") == 1).cast("double"), F.lit(0.0))).alias("success_rate"))


def goal_report(report: DataFrame, games: DataFrame, teams: DataFrame, players: DataFrame,
                offsets: Sequence[int] = (-4, -2, -1, 0)) -> DataFrame:
    """Every goal from a shot with its caption and the values of the actions ``offsets`` from it.

    ``report`` also carries period_id and time_seconds; it is read twice, for
    the goals and for their build-up.
    """
    order = Window.partitionBy("game_id").orderBy("period_id", "action_id")
    goals = report.where("type_id = 11 AND result_id = 1").select(
        "game_id", F.row_number().over(order).alias("goal_number"), F.col("action_id").alias("_goal"), match_minute().alias("minute"))
    names = teams.select("team_id", "team_name").dropDuplicates(["team_id"])
    home, away = (names.select(F.col("team_id").alias(f"{side}_team_id"), F.col("team_name").alias(f"{side}_team_name"))
                  for side in ("home", "away"))
    captions = games.dropDuplicates(["game_id"]).join(home, "home_team_id", "left").join(away, "away_team_id", "left")
    steps = (goals.join(captions, "game_id", "left").select("game_id", "goal_number", "_goal", goal_caption().alias("caption"))
             .withColumn("offset", F.explode(F.array(*[F.lit(o) for o in offsets])))
             .withColumn("action_id", F.col("_goal") + F.col("offset")))
    second = F.pmod(F.floor("time_seconds"), F.lit(60))
    return (report.join(steps, ["game_id", "action_id"])
            .join(players.select("player_id", "player_name").dropDuplicates(["player_id"]), "player_id", "left")
            .select("game_id", "goal_number", "offset", "action_id", "caption",
                    F.concat(match_minute().cast("string"), F.lit("m"), second.cast("string"), F.lit("s")).alias("clock"),
                    type_name().alias("type_name"), "team_id", "player_name", "vaep", "p_success", "vaep_adjusted"))


def value_quantiles(values: DataFrame, col: str = "vaep_value", accuracy: int = 10000) -> DataFrame:
    """n and approximate 10th, 50th and 90th percentiles of ``col`` per type_name
    (relative rank error 1 / accuracy, computed with mergeable sketches)."""
    named = values.withColumn("type_name", type_name()).where(F.col("type_name").isNotNull())
    q = F.percentile_approx(col, [0.1, 0.5, 0.9], accuracy)
    return named.groupBy("type_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "type_name", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def similar_actions(report_with_geometry: DataFrame, p_range=(0.45, 0.55), length_range=(20.0, 30.0),
                    x_range=(35.0, 70.0), y_range=(23.0, 45.0), min_end_x: float = 70.0,
                    max_end_y: float = 23.0, min_start_x: float = 52.5, pass_type: int = 0) -> DataFrame:
    """Passes near a given situation, with success probability and adjusted
    value rounded to 4 places (halves to even)."""
    r = report_with_geometry
    d = geo.action_distance()
    sel = r.where((F.col("type_id") == pass_type) & (F.col("start_x") >= min_start_x)
                  & F.col("p_success").between(*p_range) & d.between(*length_range)
                  & F.col("start_x").between(*x_range) & F.col("start_y").between(*y_range)
                  & (F.col("end_x") >= min_end_x) & (F.col("end_y") <= max_end_y))
    return sel.select("game_id", "action_id", "player_id",
                      F.coalesce(F.col("result_id") == 1, F.lit(False)).alias("is_success"),
                      F.bround("p_success", 4).alias("p_success"),
                      F.bround("vaep_adjusted", 4).alias("vaep_adjusted"))


def season_games(actions: DataFrame, games: DataFrame, competitions: DataFrame, competition_name: str | None = None,
                 season_name: str | None = None, venue: str | None = None) -> DataFrame:
    """Games with actions and the names of their competition and season, sliced by exact name.

    Values depend on whole games only, so actions can be restricted to these
    games before they are valued. A competition without actions is an error.
    """
    names = competitions.select("competition_id", "season_id", "competition_name", "season_name").dropDuplicates(["competition_id", "season_id"])
    found = (games.select("game_id", "competition_id", "season_id", "venue").dropDuplicates(["game_id"])
             .join(names, ["competition_id", "season_id"], "left").join(actions.select("game_id").distinct(), "game_id", "left_semi"))
    if competition_name is not None:
        found = found.where(F.col("competition_name") == competition_name)
        if found.isEmpty():
            raise ValueError(f"no actions in a competition named {competition_name!r}")
    for column, wanted in (("season_name", season_name), ("venue", venue)):
        found = found if wanted is None else found.where(F.col(column) == wanted)
    return found.drop("venue")


def player_season_report(report: DataFrame, chosen: DataFrame, games: DataFrame, player_games: DataFrame, teams: DataFrame,
                         players: DataFrame, team_name: str | None = None, type_name: str | None = None,
                         player_ids: Sequence[int] | None = None) -> DataFrame:
    """Passes, crosses, dribbles and shots per competition, season, club, player and type.

    ``report`` is the action report, ``chosen`` the games of ``season_games``;
    the further slices keep matching actions. Minutes are the player's for that
    club in the whole competition-season, whatever the slices.
    """
    kind = F.element_at(F.create_map(*[F.lit(x) for pair in REPORT_TYPES.items() for x in pair]), F.col("type_id"))
    rows = report.drop("competition_id").where(F.col("player_id").isNotNull() & F.col("type_id").isin(list(REPORT_TYPES)))
    if type_name is not None:
        rows = rows.where(F.col("type_id").isin([i for i, name in REPORT_TYPES.items() if name == type_name]))
    if player_ids is not None:
        rows = rows.where(F.col("player_id").isin(list(player_ids)))
    if team_name is not None:
        rows = rows.join(teams.where(F.col("team_name") == team_name).select("team_id"), "team_id", "left_semi")
    keys = ["competition_id", "season_id", "team_id", "player_id"]
    sums = [F.sum(c).alias(f"{c}_sum") for c in ("vaep", "vaep_adjusted", "vaep_offensive", "vaep_defensive")]
    stats = rows.join(chosen, "game_id").groupBy(*keys, kind.alias("type_name")).agg(
        F.first("competition_name").alias("competition_name"), F.first("season_name").alias("season_name"), F.count("*").alias("n_actions"),
        F.coalesce(F.sum("xg"), F.lit(0.0)).alias("xg_sum"), F.avg("p_success").alias("p_success_mean"), *sums)
    minutes = (player_games.dropDuplicates(["game_id", "player_id"]).join(
        games.select("game_id", "competition_id", "season_id").dropDuplicates(["game_id"]), "game_id")
        .groupBy(*keys).agg(F.sum("minutes_played").cast("long").alias("minutes")))
    return (stats.join(minutes, keys, "left").join(teams.select("team_id", "team_name").dropDuplicates(["team_id"]), "team_id", "left")
            .join(players.select("player_id", "player_name").dropDuplicates(["player_id"]), "player_id", "left")
            .select(*keys, "type_name", "competition_name", "season_name", "team_name", "player_name", "n_actions", "xg_sum", "p_success_mean",
                    "vaep_sum", "vaep_adjusted_sum", "vaep_offensive_sum", "vaep_defensive_sum", "minutes"))
