"""Landing a stream gives each season few files, however many tasks there are."""

from pathlib import Path

from pyspark.sql import functions as F

from touchline.streaming import land_stream


def test_a_season_gets_few_files(spark, tmp_path):
    seasons, tasks = 10, int(spark.conf.get("spark.sql.shuffle.partitions"))
    # made up for the test: ten games of 100 events, each in a season of its own
    events = spark.range(100 * seasons).select(
        F.concat(F.lit("event-"), "id").alias("id"), F.pmod("id", F.lit(seasons)).alias("game_id"), F.col("id").cast("int").alias("index"),
        F.lit(1).alias("period"), F.lit("Pass").alias("type"))
    games = spark.range(seasons).select(F.col("id").alias("game_id"), F.lit(1).cast("long").alias("competition_id"), F.col("id").alias("season_id"))
    events.write.parquet(f"{tmp_path}/arrivals")
    land_stream.start_landing(spark, f"{tmp_path}/arrivals", games, f"{tmp_path}/landed", f"{tmp_path}/quarantine",
                              f"{tmp_path}/progress").awaitTermination()
    landed = land_stream.read_landed_stream(spark, f"{tmp_path}/landed")
    assert landed.count() == landed.select("id").distinct().count() == 100 * seasons
    assert len([*Path(tmp_path, "landed").rglob("part-*.parquet")]) < tasks + seasons
