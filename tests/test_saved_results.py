"""Saved results belong to the rows they came from; samples, exports and training rows keep their promises."""

import os
import shutil

from pyspark.sql import functions as F

from touchline.operators.splits import sample_exact, seeded_hash
from touchline.plans import store_jobs
from touchline.session import training_frame
from touchline.sources import export


def test_store_follows_a_changed_input(spark, odd_dir, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    os.mkdir(data)
    for name in os.listdir(odd_dir):
        shutil.copyfile(f"{odd_dir}/{name}", f"{data}/{name}")
    for where in (None, out):
        before = store_jobs.read_match_data(spark, data, out_dir=where).count()
        fewer = spark.read.parquet(f"{odd_dir}/actions.parquet").where("action_id < 5").toPandas()
        os.remove(f"{data}/actions.parquet")
        fewer.to_parquet(f"{data}/actions.parquet")
        after = store_jobs.read_match_data(spark, data, out_dir=where).count()
        assert 0 < after < before
        os.remove(f"{data}/actions.parquet")
        shutil.copyfile(f"{odd_dir}/actions.parquet", f"{data}/actions.parquet")
        assert store_jobs.read_match_data(spark, data, out_dir=where).count() == before


def test_exact_sample_takes_the_smallest_hashes(spark):
    df = spark.range(5000).withColumn("k", F.col("id") * 3)
    want = {r["id"] for r in df.orderBy(seeded_hash(["k"], 42), "k").limit(777).collect()}
    assert {r["id"] for r in sample_exact(df, ["k"], 777).collect()} == want
    assert sample_exact(df, ["k"], 9999).count() == 5000 and sample_exact(df, ["k"], 0).count() == 0


def test_training_partitions_grow_with_the_rows(spark):
    least = spark.sparkContext.defaultParallelism
    small, large = (training_frame(spark.range(n), rows_per_partition=100) for n in (50, 5000))
    assert small.rdd.getNumPartitions() == least and large.rdd.getNumPartitions() == 50 and large.count() == 5000


def test_csv_doubles_inner_quotes(spark, tmp_path):
    value = 'the "hot", club'
    export.export_csv(spark.createDataFrame([(value,)], "name string"), str(tmp_path / "csv"))
    found = [line for p in (tmp_path / "csv").iterdir() if p.name.startswith("part-") for line in p.read_text().splitlines()]
    assert '"the ""hot"", club"' in found
    assert export.read_csv_as_text(spark, str(tmp_path / "csv"), ["name"]).first()["name"] == value
