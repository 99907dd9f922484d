"""The match store: Parquet tables for later jobs, and whole-game upserts.

Actions are stored partitioned by competition and season (partition pruning
for one competition-season), sorted by game and action inside the files.
Upserts go to a store of versions: a corrected delivery is added as a new
version, and readers take each game from the latest version that holds it. So
every game is either entirely old or entirely new, and applying the same
delivery again gives the same rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources import tables as T

WHOLE = "_whole"  # marks a version that holds all games; readers of the rows skip the file
MERGED_AFTER = 10

DIMENSIONS = ("competitions", "games", "teams", "players", "player_games")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def stored_actions(actions: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct actions (NaN xG as NULL) with the competition and season of their game."""
    comp = games.select("game_id", "competition_id", "season_id").dropDuplicates(["game_id"])
    return T.distinct_actions(actions, by_game=False).join(comp, "game_id", "left")


def write_match_data(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Write the five dimension tables (repeated rows removed) and the actions,
    partitioned by competition and season, to ``store_dir``. Rewriting the
    same input gives the same tables."""
    for name in DIMENSIONS:
        T.read_table(spark, data_dir, name).dropDuplicates().write.mode("overwrite").parquet(f"{store_dir}/{name}")
    acts = stored_actions(T.read_table(spark, data_dir, "actions"), T.read_games(spark, data_dir))
    (acts.repartitionByRange("competition_id", "season_id", "game_id")
         .sortWithinPartitions("competition_id", "season_id", "game_id", "action_id")
         .write.mode("overwrite").partitionBy("competition_id", "season_id").parquet(f"{store_dir}/actions"))


def read_stored_actions(spark: SparkSession, store_dir: str) -> DataFrame:
    df = spark.read.parquet(f"{store_dir}/actions")
    return (df.withColumn("competition_id", F.col("competition_id").cast("long"))
              .withColumn("season_id", F.col("season_id").cast("long")))


def read_stored_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    if name == "actions":
        return read_stored_actions(spark, store_dir)
    return spark.read.parquet(f"{store_dir}/{name}")


def busiest_competition_season(games: DataFrame) -> tuple[int, int] | None:
    """The (competition_id, season_id) with the most games; ties to the lowest ids."""
    row = (games.dropDuplicates(["game_id"]).groupBy("competition_id", "season_id").count()
           .orderBy(F.col("count").desc(), "competition_id", "season_id").first())
    return None if row is None else (row["competition_id"], row["season_id"])


def read_match_data(spark: SparkSession, store_dir: str, competition_id: int, season_id: int) -> DataFrame:
    """Stored actions of one competition-season; the filter prunes partitions."""
    acts = read_stored_actions(spark, store_dir)
    return acts.where((F.col("competition_id") == competition_id) & (F.col("season_id") == season_id))


def write_game_store(actions: DataFrame, store_dir: str) -> None:
    """Write ``actions`` as the first version of a new store; ``store_dir`` must not exist yet."""
    (actions.withColumn("store_version", F.lit(0)).repartitionByRange("game_id").sortWithinPartitions("game_id", "action_id")
            .write.partitionBy("store_version").parquet(store_dir))


def _versions(spark: SparkSession, store_dir: str) -> list[int]:
    path = spark._jvm.org.apache.hadoop.fs.Path(store_dir)
    names = [status.getPath().getName() for status in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]
    return sorted(int(name.split("=")[1]) for name in names if name.startswith("store_version="))


def _current_versions(spark: SparkSession, store_dir: str) -> list[int]:
    """The last version that holds all games, and those after it."""
    versions = _versions(spark, store_dir)
    whole = [v for v in versions if path_exists(spark, f"{store_dir}/store_version={v}/{WHOLE}")]
    return [v for v in versions if v >= max(whole, default=0)]


def read_game_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The rows of each game from the latest version that holds it. Rows without a game id count as one game."""
    rows = spark.read.parquet(store_dir).where(F.col("store_version") >= _current_versions(spark, store_dir)[0])
    latest = rows.groupBy(F.col("game_id").alias("_game")).agg(F.max("store_version").alias("_latest"))
    current = rows.join(latest, rows["game_id"].eqNullSafe(latest["_game"]) & (rows["store_version"] == latest["_latest"]))
    return current.drop("store_version", "_game", "_latest")


def publish_version(spark: SparkSession, store_dir: str, staged: str) -> None:
    """Make the complete folder ``staged`` the next version of the store by one rename."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    version = 1 + _versions(spark, store_dir)[-1]
    if not path(store_dir).getFileSystem(spark._jsc.hadoopConfiguration()).rename(path(staged), path(f"{store_dir}/store_version={version}")):
        raise OSError(f"could not publish {staged} as version {version} of {store_dir}")


def merge_versions(spark: SparkSession, store_dir: str) -> None:
    """Write all current rows as one version, so that later reads skip every version before it.

    The rows stay the same for readers before, during and after the merge. The
    skipped versions stay on disk; whoever owns the store may delete them.
    """
    staged = f"{store_dir}/_staged-{uuid.uuid4().hex}"
    read_game_store(spark, store_dir).repartitionByRange("game_id").sortWithinPartitions("game_id", "action_id").write.parquet(staged)
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{staged}/{WHOLE}")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark).close()
    publish_version(spark, store_dir, staged)


def replace_games(spark: SparkSession, store_dir: str, delivery: DataFrame) -> None:
    """Replace every game present in ``delivery`` by the delivery's rows.

    Only the delivery is written, into a folder that readers skip; one rename
    then makes it the store's next version. A reader sees all its games old or
    all new, and a run stopped at any point can simply be repeated. This needs
    a file system that renames folders in one step, and one writer at a time.

    Replaced rows stay on disk. Every ``MERGED_AFTER`` versions the store is
    merged, so that reads don't slow down with the number of corrections.
    """
    fields = [f for f in spark.read.parquet(store_dir).schema.fields if f.name != "store_version"]
    staged = f"{store_dir}/_staged-{uuid.uuid4().hex}"
    (delivery.select(*[F.col(f.name).cast(f.dataType) for f in fields])
             .repartitionByRange("game_id").sortWithinPartitions("game_id", "action_id").write.parquet(staged))
    publish_version(spark, store_dir, staged)
    if len(_current_versions(spark, store_dir)) > MERGED_AFTER:
        merge_versions(spark, store_dir)


def revalue_games(spark: SparkSession, store_dir: str, delivery: DataFrame, value: Callable[[DataFrame], DataFrame]) -> None:
    """Bring a store of action values up to date after a corrected delivery of whole games.

    Only the delivered actions are valued, by ``value``; their games' stored
    values are replaced as in ``replace_games``, all other games keep theirs.
    """
    replace_games(spark, store_dir, value(delivery))
