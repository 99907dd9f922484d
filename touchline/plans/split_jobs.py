"""Split and sampling jobs with fixed seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import splits
from touchline.sources import tables as T


def split_games(spark: SparkSession, data_dir: str, train_percentage: float = 0.5, seed: int = 42,
                shuffle: bool = True) -> DataFrame:
    """Games split into train (floor(n x p) games) and test."""
    return splits.split_keys(T.read_games(spark, data_dir), ["game_id"], train_percentage, seed, shuffle)


def split_validation(spark: SparkSession, data_dir: str, train_percentage: float = 0.5,
                     validation_percentage: float = 0.25, seed: int = 42) -> DataFrame:
    """Games split into train, validation and test."""
    return splits.split_three_ways(T.read_games(spark, data_dir), ["game_id"], train_percentage,
                                   validation_percentage, seed)


def split_stratified(spark: SparkSession, data_dir: str, train_share: float = 0.5, seed: int = 42) -> DataFrame:
    """Actions split into train and test keeping each team's share of rows."""
    acts = T.read_actions(spark, data_dir, by_game=False).select("game_id", "action_id", "team_id")
    out = splits.split_stratified(acts, ["game_id", "action_id"], "team_id", train_share, seed)
    return out.select("game_id", "action_id", "team_id", "split")


def sample_exact(spark: SparkSession, data_dir: str, n: int = 50000, seed: int = 42) -> DataFrame:
    """Exactly min(n, actions) seeded actions, every action equally likely."""
    acts = T.read_actions(spark, data_dir, by_game=False).select("game_id", "action_id", "type_id", "result_id")
    return splits.sample_exact(acts, ["game_id", "action_id"], n, seed)


def game_halves(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Games that have actions split in seeded halves (train holds floor(n/2))."""
    acts = T.read_table(spark, data_dir, "actions").select("game_id")
    return splits.split_keys(acts, ["game_id"], 0.5, seed, True)


def with_split(actions: DataFrame, halves: DataFrame) -> DataFrame:
    return actions.join(halves.select("game_id", "split"), "game_id")


def train_test(actions: DataFrame, halves: DataFrame) -> tuple[DataFrame, DataFrame]:
    tagged = with_split(actions, halves)
    return (tagged.where(F.col("split") == "train").drop("split"),
            tagged.where(F.col("split") == "test").drop("split"))
