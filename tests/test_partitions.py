"""Partitions by game stay small however many rows there are."""

from touchline.operators import features
from touchline.plans import model_jobs
from touchline.sources import tables


def test_many_rows_get_partitions_of_bounded_size(spark):
    frame = spark.range(100).withColumnRenamed("id", "game_id")
    assert tables.partition_by_game(frame, 40 * tables.PARTITION_ROWS).rdd.getNumPartitions() == 40


def test_actions_of_many_games_are_spread(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(tables, "PARTITION_ROWS", 100)
    rows = tables.read_table(spark, sf_dir, "actions").count()
    assert tables.read_actions(spark, sf_dir).rdd.getNumPartitions() == -(-rows // 100)


def test_a_partition_holds_at_most_about_100_000_rows(spark):
    frame = spark.range(100).withColumnRenamed("id", "game_id")
    assert tables.partition_by_game(frame, 4_800_000).rdd.getNumPartitions() >= 48


def test_value_features_are_built_in_partitions_of_bounded_size(spark, sf_dir, monkeypatch):
    rows = tables.read_actions(spark, sf_dir).count()
    monkeypatch.setattr(tables, "PARTITION_ROWS", rows // 20)
    build, seen = features.states_for_features, []

    def counted(actions, *args, **named):
        seen.append(actions.rdd.getNumPartitions())
        return build(actions, *args, **named)

    monkeypatch.setattr(features, "states_for_features", counted)
    model_jobs.vaep_value_job(spark, sf_dir, n_trees=1, depth=1)
    assert seen == [-(-rows // (rows // 20)), -(-3 * rows // (rows // 20))]  # the test games come once per scenario
