"""Jobs over games, line-ups and dimensions: schedules, standings, names.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. The ``*_SQL``
constants state the same results in plain SQL over tables of the same names;
the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import vocab
from touchline.operators import reports
from touchline.sources import tables as T


def _teams(spark: SparkSession, d: str) -> DataFrame:
    return T.read_table(spark, d, "teams").select("team_id", "team_name").dropDuplicates(["team_id"])


def enrich_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games with competition, season and home and away team names (left lookups)."""
    g = T.read_games(spark, data_dir)
    comp = T.read_competitions(spark, data_dir).select("competition_id", "season_id", "competition_name", "season_name")
    teams = _teams(spark, data_dir)
    home = teams.select(F.col("team_id").alias("home_team_id"), F.col("team_name").alias("home_team_name"))
    away = teams.select(F.col("team_id").alias("away_team_id"), F.col("team_name").alias("away_team_name"))
    out = (g.join(comp, ["competition_id", "season_id"], "left")
            .join(home, "home_team_id", "left").join(away, "away_team_id", "left"))
    return out.select("game_id", "competition_name", "season_name", "home_team_name", "away_team_name",
                      "home_score", "away_score")


ENRICH_GAMES_SQL = """
SELECT g.game_id, c.competition_name, c.season_name, h.team_name AS home_team_name, a.team_name AS away_team_name,
       g.home_score, g.away_score
FROM games g
LEFT JOIN (SELECT DISTINCT competition_id, season_id, competition_name, season_name FROM competitions) c
  ON c.competition_id = g.competition_id AND c.season_id = g.season_id
LEFT JOIN teams h ON h.team_id = g.home_team_id
LEFT JOIN teams a ON a.team_id = g.away_team_id"""


def fixture_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each competition-season's schedule numbered by game day, date and game id.

    A season holds a bounded number of games, so the window per season is small.
    """
    g = T.read_games(spark, data_dir)
    teams = _teams(spark, data_dir)
    home = teams.select(F.col("team_id").alias("home_team_id"), F.col("team_name").alias("home_team_name"))
    away = teams.select(F.col("team_id").alias("away_team_id"), F.col("team_name").alias("away_team_name"))
    w = Window.partitionBy("competition_id", "season_id").orderBy("game_day", "game_date", "game_id")
    out = g.join(home, "home_team_id", "left").join(away, "away_team_id", "left")
    return out.select("competition_id", "season_id", F.row_number().over(w).alias("fixture_no"), "game_id",
                      "game_day", "game_date", "home_team_name", "away_team_name", "home_score", "away_score",
                      "venue", "referee")


FIXTURE_LIST_SQL = """
SELECT g.competition_id, g.season_id,
       CAST(row_number() OVER (PARTITION BY g.competition_id, g.season_id ORDER BY g.game_day, g.game_date, g.game_id) AS INTEGER) AS fixture_no,
       g.game_id, g.game_day, g.game_date, h.team_name AS home_team_name, a.team_name AS away_team_name,
       g.home_score, g.away_score, g.venue, g.referee
FROM games g LEFT JOIN teams h ON h.team_id = g.home_team_id LEFT JOIN teams a ON a.team_id = g.away_team_id"""


def team_game_rows_of(games: DataFrame) -> DataFrame:
    """Two rows per played game, one per side, with goals for and against."""
    played = games.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    home = F.struct(F.col("home_team_id").alias("team_id"), F.lit(True).alias("is_home"),
                    F.col("home_score").alias("gf"), F.col("away_score").alias("ga"))
    away = F.struct(F.col("away_team_id").alias("team_id"), F.lit(False).alias("is_home"),
                    F.col("away_score").alias("gf"), F.col("home_score").alias("ga"))
    rows = played.select("game_id", "competition_id", "season_id", "game_day",
                         F.explode(F.array(home, away)).alias("_r"))
    return rows.select("game_id", "competition_id", "season_id", "_r.team_id", "_r.is_home", "game_day",
                       "_r.gf", "_r.ga")


def team_game_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_game_rows_of(T.read_games(spark, data_dir)).select(
        "game_id", "team_id", "is_home", "game_day", "gf", "ga")


TEAM_GAME_ROWS_SQL = """
SELECT game_id, home_team_id AS team_id, true AS is_home, game_day, home_score AS gf, away_score AS ga
FROM games WHERE home_score IS NOT NULL AND away_score IS NOT NULL
UNION ALL
SELECT game_id, away_team_id, false, game_day, away_score, home_score
FROM games WHERE home_score IS NOT NULL AND away_score IS NOT NULL"""


def league_table_of(games: DataFrame) -> DataFrame:
    """Standings per competition and season: 3 points a win, 1 a draw."""
    rows = team_game_rows_of(games)
    agg = rows.groupBy("competition_id", "season_id", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("gf") > F.col("ga")).alias("wins"),
        F.count_if(F.col("gf") == F.col("ga")).alias("draws"),
        F.count_if(F.col("gf") < F.col("ga")).alias("losses"),
        F.sum("gf").cast("long").alias("gf"),
        F.sum("ga").cast("long").alias("ga"),
    )
    agg = agg.withColumn("gd", F.col("gf") - F.col("ga")).withColumn(
        "points", 3 * F.col("wins") + F.col("draws"))
    w = Window.partitionBy("competition_id", "season_id").orderBy(
        F.col("points").desc(), F.col("gd").desc(), F.col("gf").desc(), F.col("team_id"))
    return agg.select("competition_id", "season_id", "team_id", F.row_number().over(w).alias("position"),
                      "played", "wins", "draws", "losses", "gf", "ga", "gd", "points")


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return league_table_of(T.read_games(spark, data_dir))


LEAGUE_TABLE_SQL = """
WITH r AS (""" + TEAM_GAME_ROWS_SQL.replace("SELECT game_id, home_team_id", "SELECT competition_id, season_id, game_id, home_team_id").replace(
    "SELECT game_id, away_team_id", "SELECT competition_id, season_id, game_id, away_team_id") + """),
a AS (
  SELECT competition_id, season_id, team_id, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS wins,
         count(*) FILTER (WHERE gf = ga) AS draws, count(*) FILTER (WHERE gf < ga) AS losses,
         CAST(sum(gf) AS BIGINT) AS gf, CAST(sum(ga) AS BIGINT) AS ga
  FROM r GROUP BY competition_id, season_id, team_id
)
SELECT competition_id, season_id, team_id,
       CAST(row_number() OVER (PARTITION BY competition_id, season_id
            ORDER BY 3 * wins + draws DESC, gf - ga DESC, gf DESC, team_id) AS INTEGER) AS position,
       played, wins, draws, losses, gf, ga, gf - ga AS gd, 3 * wins + draws AS points
FROM a"""


class UnknownNameError(ValueError):
    """A requested competition or season name does not occur in competitions."""


def _check_names(comp: DataFrame, column: str, names: Sequence[str] | None) -> None:
    if names is None:
        return
    spark = comp.sparkSession
    wanted = spark.createDataFrame([(n,) for n in names], f"{column} string")
    unknown = [r[0] for r in wanted.join(comp.select(column), column, "left_anti").distinct().collect()]
    if unknown:
        raise UnknownNameError(f"unknown {column.replace('_', ' ')}: {', '.join(sorted(unknown))}")


def selected_competitions(spark: SparkSession, data_dir: str, competition_names: Sequence[str] | None = None,
                          season_names: Sequence[str] | None = ("2015/2016",)) -> DataFrame:
    """Competition-seasons matching the requested names (all competitions when
    ``competition_names`` is None); unknown names raise ``UnknownNameError``."""
    comp = T.read_competitions(spark, data_dir)
    _check_names(comp, "competition_name", competition_names)
    _check_names(comp, "season_name", season_names)
    sel = comp
    if competition_names is not None:
        sel = sel.where(F.col("competition_name").isin(list(competition_names)))
    if season_names is not None:
        sel = sel.where(F.col("season_name").isin(list(season_names)))
    return sel


def select_games(spark: SparkSession, data_dir: str, competition_names: Sequence[str] | None = None,
                 season_names: Sequence[str] | None = ("2015/2016",)) -> DataFrame:
    """Games of the selected competition-seasons, postponed games included."""
    sel = selected_competitions(spark, data_dir, competition_names, season_names)
    g = T.read_games(spark, data_dir)
    out = g.join(sel.select("competition_id", "season_id", "competition_name", "season_name"),
                 ["competition_id", "season_id"])
    return out.select("game_id", "competition_id", "season_id", "competition_name", "season_name",
                      "game_date", "home_team_id", "away_team_id")


def competitions_with_games(spark: SparkSession, data_dir: str, competition_names: Sequence[str] | None = None,
                            season_names: Sequence[str] | None = ("2015/2016",)) -> DataFrame:
    """The selected competition-seasons that have at least one game."""
    sel = selected_competitions(spark, data_dir, competition_names, season_names)
    return sel.join(T.read_games(spark, data_dir), ["competition_id", "season_id"], "left_semi")


SELECT_GAMES_SQL = """
SELECT g.game_id, g.competition_id, g.season_id, c.competition_name, c.season_name, g.game_date,
       g.home_team_id, g.away_team_id
FROM games g JOIN (SELECT DISTINCT competition_id, season_id, competition_name, season_name FROM competitions
                   WHERE season_name = '2015/2016') c
  ON c.competition_id = g.competition_id AND c.season_id = g.season_id"""


def search_players(spark: SparkSession, data_dir: str, pattern: str = "zé") -> DataFrame:
    """Players whose name contains a match of ``pattern``, ignoring case with
    simple Unicode case folding; names are matched as stored."""
    p = T.read_table(spark, data_dir, "players").dropDuplicates(["player_id"])
    return p.where(F.col("player_name").rlike("(?iu)" + pattern)).select("player_id", "player_name")


SEARCH_PLAYERS_SQL = """
SELECT DISTINCT player_id, player_name FROM players WHERE regexp_matches(player_name, '(?i)zé')"""


def position_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appearances grouped into backs, midfielders and forwards (wide players left out)."""
    return reports.position_group_rows(T.read_player_games(spark, data_dir))


POSITION_GROUP_SQL = """
WITH pg AS (SELECT * FROM player_games QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY team_id) = 1)
SELECT pg.game_id, pg.player_id, pg.team_id, pg.starting_position_name, w.position_group
FROM pg JOIN (VALUES ('back'), ('midfield'), ('forward')) AS w(position_group)
  ON contains(lower(pg.starting_position_name), w.position_group)
 AND NOT contains(lower(pg.starting_position_name), 'wing')"""


def minutes_from_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.minutes_from_lineups(T.read_player_games(spark, data_dir))


MINUTES_FROM_LINEUPS_SQL = """
WITH pg AS (SELECT * FROM player_games QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY team_id) = 1)
SELECT player_id, CAST(sum(minutes_played) AS BIGINT) AS total_minutes_played, count(*) AS n_appearances,
       count(*) FILTER (WHERE is_starter) AS n_starts
FROM pg GROUP BY player_id"""


def minutes_from_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.minutes_from_actions(T.read_actions(spark, data_dir), T.read_player_games(spark, data_dir))


MINUTES_FROM_ACTIONS_SQL = """
WITH pg AS (SELECT * FROM player_games QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY team_id) = 1),
x AS (SELECT DISTINCT game_id, player_id, team_id FROM actions WHERE player_id IS NOT NULL),
m AS (
  SELECT x.player_id, x.game_id, max(pg.minutes_played) AS m FROM x
  LEFT JOIN pg ON pg.game_id = x.game_id AND pg.player_id = x.player_id AND pg.team_id = x.team_id
  GROUP BY x.player_id, x.game_id
)
SELECT player_id, count(*) AS n_games, CAST(coalesce(sum(m), 0) AS BIGINT) AS season_minutes FROM m GROUP BY player_id"""


def player_first_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: first game and club (lowest game and action id), club count, actions."""
    acts = T.read_actions(spark, data_dir, by_game=False).where(F.col("player_id").isNotNull())
    first = F.min_by(F.struct("game_id", "team_id"), F.struct("game_id", "action_id"))
    agg = acts.groupBy("player_id").agg(
        first["game_id"].alias("first_game_id"), first["team_id"].alias("first_team_id"),
        F.count_distinct("team_id").alias("n_teams"), F.count(F.lit(1)).alias("n_actions"))
    names = _teams(spark, data_dir).select(F.col("team_id").alias("first_team_id"),
                                           F.col("team_name").alias("first_team_name"))
    return agg.join(names, "first_team_id", "left").select(
        "player_id", "first_game_id", "first_team_id", "first_team_name", "n_teams", "n_actions")


PLAYER_FIRST_METADATA_SQL = """
WITH a AS (SELECT DISTINCT game_id, action_id, team_id, player_id FROM actions WHERE player_id IS NOT NULL),
f AS (SELECT player_id, game_id, team_id FROM a QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY game_id, action_id) = 1),
c AS (SELECT player_id, count(DISTINCT team_id) AS n_teams, count(*) AS n_actions FROM a GROUP BY player_id)
SELECT c.player_id, f.game_id AS first_game_id, f.team_id AS first_team_id, t.team_name AS first_team_name,
       c.n_teams, c.n_actions
FROM c JOIN f ON f.player_id = c.player_id LEFT JOIN teams t ON t.team_id = f.team_id"""


def enrich_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions with vocabulary names, game date, competition, season, team and player names."""
    acts = T.read_actions(spark, data_dir, by_game=False)
    g = T.read_games(spark, data_dir).select("game_id", "game_date", "competition_id", "season_id")
    comp = T.read_competitions(spark, data_dir).select("competition_id", "season_id", "competition_name", "season_name")
    players = T.read_table(spark, data_dir, "players").select("player_id", "player_name").dropDuplicates(["player_id"])
    out = (acts.join(g, "game_id", "left").join(comp, ["competition_id", "season_id"], "left")
               .join(_teams(spark, data_dir), "team_id", "left").join(players, "player_id", "left"))
    return out.select("game_id", "action_id", vocab.type_name().alias("type_name"),
                      vocab.result_name().alias("result_name"), vocab.bodypart_name().alias("bodypart_name"),
                      "game_date", "competition_name", "season_name", "team_name", "player_name")


ENRICH_ACTIONS_SQL = f"""
WITH a AS (SELECT DISTINCT game_id, action_id, team_id, player_id, type_id, result_id, bodypart_id FROM actions)
SELECT a.game_id, a.action_id, {vocab.sql_lookup(vocab.ACTION_TYPES, 'a.type_id')} AS type_name,
       {vocab.sql_lookup(vocab.RESULTS, 'a.result_id')} AS result_name,
       {vocab.sql_lookup(vocab.BODYPARTS, 'a.bodypart_id')} AS bodypart_name,
       g.game_date, c.competition_name, c.season_name, t.team_name, p.player_name
FROM a LEFT JOIN games g ON g.game_id = a.game_id
LEFT JOIN (SELECT DISTINCT competition_id, season_id, competition_name, season_name FROM competitions) c
  ON c.competition_id = g.competition_id AND c.season_id = g.season_id
LEFT JOIN teams t ON t.team_id = a.team_id LEFT JOIN players p ON p.player_id = a.player_id"""


def attach_xg_of(actions: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Replace the actions' xg by the provider's xG of the matching Shot event.

    Actions without an event id match nothing; each gets a key of its own, or
    they would all meet in one task.
    """
    shots = (raw_events.where(F.col("type") == "Shot")
             .select(F.col("id").alias("_event"), F.col("shot.statsbomb_xg").alias("xg"))
             .dropDuplicates(["_event"]))
    base = actions.drop("xg") if "xg" in actions.columns else actions
    no_event = F.concat(F.lit("no event "), F.xxhash64("game_id", "action_id").cast("string"))
    keyed = base.withColumn("_event", F.coalesce("original_event_id", no_event))
    return keyed.join(shots, "_event", "left").drop("_event")


def attach_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    acts = T.read_actions(spark, data_dir, by_game=False)
    out = attach_xg_of(acts, T.read_table(spark, data_dir, "raw_events"))
    return out.select("game_id", "action_id", "original_event_id", "xg")


ATTACH_XG_SQL = """
WITH a AS (SELECT DISTINCT game_id, action_id, original_event_id FROM actions),
s AS (SELECT DISTINCT id, shot.statsbomb_xg AS xg FROM raw_events WHERE type = 'Shot')
SELECT a.game_id, a.action_id, a.original_event_id, s.xg FROM a LEFT JOIN s ON s.id = a.original_event_id"""


def team_xg_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals against the provider's xG per team and competition-season (own goals not counted)."""
    acts = T.read_actions(spark, data_dir, by_game=False, where=F.col("type_id").isin(*vocab.SHOT_TYPES))
    g = T.read_games(spark, data_dir).select("game_id", "competition_id", "season_id")
    shots = acts.join(g, "game_id")
    return shots.groupBy("competition_id", "season_id", "team_id").agg(
        F.count(F.lit(1)).alias("shots"),
        F.count_if(F.col("result_id") == 1).alias("goals"),
        F.coalesce(F.sum("xg"), F.lit(0.0)).alias("xg_total"),
        F.count_if(F.col("xg").isNull()).alias("xg_missing"),
    ).withColumn("goals_minus_xg", F.col("goals") - F.col("xg_total"))


TEAM_XG_TABLE_SQL = """
WITH a AS (SELECT DISTINCT game_id, action_id, team_id, type_id, result_id,
                  CASE WHEN isnan(xg) THEN NULL ELSE xg END AS xg FROM actions WHERE type_id IN (11, 12, 13))
SELECT g.competition_id, g.season_id, a.team_id, count(*) AS shots, count(*) FILTER (WHERE result_id = 1) AS goals,
       coalesce(sum(xg), 0e0) AS xg_total, count(*) FILTER (WHERE xg IS NULL) AS xg_missing,
       count(*) FILTER (WHERE result_id = 1) - coalesce(sum(xg), 0e0) AS goals_minus_xg
FROM a JOIN games g ON g.game_id = a.game_id GROUP BY g.competition_id, g.season_id, a.team_id"""
