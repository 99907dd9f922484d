"""The whole chain from raw events: every game counts, and later seasons stay out of earlier tests."""

import shutil

from pyspark.sql import functions as F

from touchline.plans import model_jobs


def test_later_seasons_change_nothing(spark, odd_dir, tmp_path):
    names = [r[0] for r in model_jobs.success_model_next_season(spark, odd_dir).select("season_name").orderBy("season_name").collect()]
    last = spark.read.parquet(f"{odd_dir}/games.parquet").join(
        spark.read.parquet(f"{odd_dir}/competitions.parquet").where(F.col("season_name") == names[-1]), ["competition_id", "season_id"])
    for name in ("games", "competitions"):
        shutil.copyfile(f"{odd_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    late = F.col("game_id").isin([r["game_id"] for r in last.select("game_id").distinct().collect()])
    spark.read.parquet(f"{odd_dir}/actions.parquet").withColumn("result_id", F.when(late, 0).otherwise(F.col("result_id"))).write.parquet(
        str(tmp_path / "actions.parquet"))
    rows = lambda folder: {r["season_name"]: r for r in model_jobs.success_model_next_season(spark, folder).collect()}
    before, after = rows(odd_dir), rows(str(tmp_path))
    assert all(after[n]["brier_baseline"] == before[n]["brier_baseline"] and abs(after[n]["brier"] - before[n]["brier"]) < 1e-3 for n in names[:-1])
    assert after[names[-1]]["brier_baseline"] != before[names[-1]]["brier_baseline"]
