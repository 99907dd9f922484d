"""Reading the match tables and their cleaned, de-duplicated forms.

Deliveries repeat rows: copies share their key and are exact. Cleaning removes
copies by key and turns a NaN xG into NULL. Actions are de-duplicated after a
hash partitioning by game, so the de-duplication and every later window over a
game (ordering, game states, labels, values) share one shuffle. Games have a
bounded number of actions, so partitioning by game does not skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MATCH_TABLES = ("competitions", "teams", "players", "games", "player_games",
                "actions", "raw_events")

ACTION_COLUMNS = ["game_id", "action_id", "original_event_id", "period_id", "time_seconds",
                  "team_id", "player_id", "start_x", "start_y", "end_x", "end_y",
                  "type_id", "result_id", "bodypart_id", "xg"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def nan_to_null(col: str) -> F.Column:
    return F.when(~F.isnan(F.col(col)), F.col(col)).alias(col)


def clean_actions(actions: DataFrame) -> DataFrame:
    """Actions with a NaN xG turned into NULL (other columns unchanged)."""
    if "xg" not in actions.columns:
        return actions
    return actions.withColumn("xg", F.when(~F.isnan("xg"), F.col("xg")))


PARTITION_ROWS = 100_000


def partition_by_game(df: DataFrame, rows: int) -> DataFrame:
    """``df`` hash-partitioned by game, in partitions of about ``PARTITION_ROWS`` of its ``rows`` rows.

    Adaptive execution merges partitions by their compressed size, which says
    little of the memory that later sorts take; a given number stays as it is.
    Few rows are left to it.
    """
    parts = -(-rows // PARTITION_ROWS)
    if parts <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition("game_id")
    return df.repartition(parts, "game_id")


def distinct_actions(actions: DataFrame, by_game: bool = True, where=None) -> DataFrame:
    """One row per (game_id, action_id), NaN xG as NULL.

    With ``by_game`` the rows are hash-partitioned by game first; Spark then
    reuses that partitioning for the de-duplication and for windows per game.
    ``where`` filters before the de-duplication (copies are exact, so the rows
    kept are the same), which lets the filter reach the Parquet scan and keeps
    the other rows out of the shuffle; use it for row filters only, never
    before a window over neighbouring actions.
    """
    if where is not None:
        actions = actions.where(where)
    df = partition_by_game(actions, actions.count()) if by_game else actions
    return clean_actions(df.dropDuplicates(["game_id", "action_id"]))


def distinct_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows de-duplicated by key (copies of a key are exact in every delivery)."""
    return df.dropDuplicates(list(keys))


def read_actions(spark: SparkSession, data_dir: str, by_game: bool = True, where=None) -> DataFrame:
    return distinct_actions(read_table(spark, data_dir, "actions"), by_game=by_game, where=where)


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "games")


def read_player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, data_dir, "player_games"), "game_id", "player_id")


def read_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_by(read_table(spark, data_dir, "competitions"), "competition_id", "season_id")


def union_batches(frames) -> DataFrame:
    """UNION ALL of per-game or per-season frames by column name; a column
    missing from a frame is NULL there."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
