"""Jobs that land, store, read back and export match data.

Each job writes below a folder of its own inside the shared checkpoint folder
(``spark.checkpoint.dir``), or below ``out_dir`` when one is given. The folder
depends only on the input folder, so a rerun replaces what the previous run
wrote instead of adding to it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import lineups
from touchline.plans.match_tables import LEAGUE_TABLE_SQL, league_table_of
from touchline.session import work_path
from touchline.sources import export, raw_events, store
from touchline.sources import tables as T

STORED_ACTION_COLUMNS = ["game_id", "action_id", "original_event_id", "period_id", "time_seconds", "team_id",
                         "player_id", "start_x", "start_y", "end_x", "end_y", "type_id", "result_id",
                         "bodypart_id", "xg", "competition_id", "season_id"]


def input_version(spark: SparkSession, data_dir: str) -> str:
    """A digest of the folder's path and of the name, size and time of every file in it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    files, found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join([data_dir.rstrip("/"), *sorted(found)]).encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, data_dir: str, out_dir: str | None = None) -> str:
    """The folder for a job's results: another one whenever the input changes, so
    that saved stores, models and trials are only reused for the rows they came from."""
    return out_dir.rstrip("/") if out_dir else work_path(spark, job, input_version(spark, data_dir))


def _write_store(spark: SparkSession, data_dir: str, d: str) -> None:
    store.write_match_data(spark, data_dir, d)
    spark.createDataFrame([(input_version(spark, data_dir),)], "version string").write.mode("overwrite").parquet(f"{d}/input")


def _store_is_current(spark: SparkSession, data_dir: str, d: str) -> bool:
    return (store.path_exists(spark, f"{d}/input/_SUCCESS")
            and spark.read.parquet(f"{d}/input").first()["version"] == input_version(spark, data_dir))


def write_match_data(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the match tables and return the stored action table read back."""
    d = job_dir(spark, "match_store", data_dir, out_dir)
    _write_store(spark, data_dir, d)
    return store.read_stored_actions(spark, d).select(*STORED_ACTION_COLUMNS)


def read_match_data(spark: SparkSession, data_dir: str, competition_id: int | None = None,
                    season_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Stored actions of one competition-season (default: the one with the most
    games), writing the store first if it is missing or older than the input."""
    d = job_dir(spark, "match_store", data_dir, out_dir)
    if not _store_is_current(spark, data_dir, d):
        _write_store(spark, data_dir, d)
    if competition_id is None or season_id is None:
        pair = store.busiest_competition_season(store.read_stored_table(spark, d, "games"))
        if pair is None:
            return store.read_stored_actions(spark, d).limit(0).select(
                "game_id", "action_id", "period_id", "time_seconds", "team_id", "player_id", "type_id",
                "result_id", "xg")
        competition_id, season_id = pair
    acts = store.read_match_data(spark, d, competition_id, season_id)
    return acts.select("game_id", "action_id", "period_id", "time_seconds", "team_id", "player_id", "type_id",
                       "result_id", "xg")


def land_raw_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land valid raw events partitioned by competition and season; quarantine the rest."""
    d = job_dir(spark, "landed_events", data_dir, out_dir)
    events = raw_events.read_raw_events(spark, f"{data_dir.rstrip('/')}/raw_events.parquet")
    raw_events.land_events(spark, events, T.read_games(spark, data_dir), f"{d}/events", f"{d}/quarantine")
    return raw_events.read_landed(spark, f"{d}/events").select(*raw_events.LANDED_COLUMNS)


def quarantined_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Invalid events of the last landing, with the rule they failed."""
    d = job_dir(spark, "landed_events", data_dir, out_dir)
    return spark.read.parquet(f"{d}/quarantine")


def export_report_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the league table as CSV with a header and read the files back as text."""
    d = job_dir(spark, "league_table_csv", data_dir, out_dir)
    table = league_table_of(T.read_games(spark, data_dir))
    export.export_csv(table, d)
    return export.read_csv_as_text(spark, d, table.columns)


def extract_dimensions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Player dimension from raw events (first game and club, games, events);
    the player and team dimensions are also written as tables."""
    d = job_dir(spark, "event_dimensions", data_dir, out_dir)
    events = raw_events.read_raw_events(spark, f"{data_dir.rstrip('/')}/raw_events.parquet").dropDuplicates(["id"])
    lineups.player_dimension(events).write.mode("overwrite").parquet(f"{d}/players")
    lineups.team_dimension(events).write.mode("overwrite").parquet(f"{d}/teams")
    return spark.read.parquet(f"{d}/players")


def extract_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appearances (starter flag, starting position, minutes) from line-up,
    substitution and card events."""
    events = raw_events.read_raw_events(spark, f"{data_dir.rstrip('/')}/raw_events.parquet").dropDuplicates(["id"])
    return lineups.appearances(events.where(F.col("game_id").isNotNull()))


STORED_ACTIONS_SQL = """
WITH a AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY game_id, action_id ORDER BY game_id) = 1)
SELECT a.game_id, a.action_id, a.original_event_id, a.period_id, a.time_seconds, a.team_id, a.player_id,
       a.start_x, a.start_y, a.end_x, a.end_y, a.type_id, a.result_id, a.bodypart_id,
       CASE WHEN isnan(a.xg) THEN NULL ELSE a.xg END AS xg, g.competition_id, g.season_id
FROM a LEFT JOIN (SELECT DISTINCT game_id, competition_id, season_id FROM games) g ON g.game_id = a.game_id"""

BUSIEST_SEASON_ACTIONS_SQL = """
WITH a AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY game_id, action_id ORDER BY game_id) = 1),
p AS (SELECT competition_id, season_id FROM games GROUP BY competition_id, season_id
      ORDER BY count(DISTINCT game_id) DESC, competition_id, season_id LIMIT 1)
SELECT a.game_id, a.action_id, a.period_id, a.time_seconds, a.team_id, a.player_id, a.type_id, a.result_id,
       CASE WHEN isnan(a.xg) THEN NULL ELSE a.xg END AS xg
FROM a WHERE a.game_id IN (SELECT g.game_id FROM games g JOIN p USING (competition_id, season_id))"""

LANDED_EVENTS_SQL = """
WITH e AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
v AS (
  SELECT * FROM e
  WHERE id IS NOT NULL AND game_id IS NOT NULL AND "index" IS NOT NULL AND period IS NOT NULL AND type IS NOT NULL
    AND period BETWEEN 1 AND 5
    AND (location IS NULL OR (len(location) IN (2, 3) AND location[1] BETWEEN 0 AND 120 AND location[2] BETWEEN 0 AND 80))
)
SELECT v.id, v.game_id, v."index", v.period, v.minute, v.second, v.type, v.team_id, v.player_id,
       v.location[1] AS location_x, v.location[2] AS location_y, g.competition_id, g.season_id
FROM v LEFT JOIN (SELECT DISTINCT game_id, competition_id, season_id FROM games) g ON g.game_id = v.game_id"""

EXPORTED_LEAGUE_TABLE_SQL = """
WITH t AS (""" + LEAGUE_TABLE_SQL + """)
SELECT CAST(competition_id AS VARCHAR) AS competition_id, CAST(season_id AS VARCHAR) AS season_id,
       CAST(team_id AS VARCHAR) AS team_id, CAST(position AS VARCHAR) AS position, CAST(played AS VARCHAR) AS played,
       CAST(wins AS VARCHAR) AS wins, CAST(draws AS VARCHAR) AS draws, CAST(losses AS VARCHAR) AS losses,
       CAST(gf AS VARCHAR) AS gf, CAST(ga AS VARCHAR) AS ga, CAST(gd AS VARCHAR) AS gd, CAST(points AS VARCHAR) AS points
FROM t"""

EVENT_PLAYER_DIMENSION_SQL = """
WITH e AS (SELECT * FROM raw_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
s AS (
  SELECT game_id, player_id, team_id FROM e WHERE player_id IS NOT NULL
  UNION ALL SELECT game_id, l.player_id, team_id FROM (SELECT game_id, team_id, unnest(tactics.lineup) AS l FROM e
                                                       WHERE tactics.lineup IS NOT NULL)
  UNION ALL SELECT game_id, substitution.replacement_id, team_id FROM e WHERE substitution.replacement_id IS NOT NULL
),
s2 AS (SELECT * FROM s WHERE player_id IS NOT NULL),
f AS (SELECT player_id, game_id AS first_game_id, team_id AS first_team_id FROM s2
      QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY game_id, team_id) = 1),
n AS (SELECT player_id, count(DISTINCT game_id) AS n_games FROM s2 GROUP BY player_id),
ev AS (SELECT player_id, count(*) AS n_events FROM e WHERE player_id IS NOT NULL GROUP BY player_id)
SELECT f.player_id, f.first_game_id, f.first_team_id, n.n_games, coalesce(ev.n_events, 0) AS n_events
FROM f JOIN n USING (player_id) LEFT JOIN ev USING (player_id)"""
