"""The additive model's fit, on rows made up for the tests."""

import uuid

import pytest
from pyspark.sql import functions as F

from touchline.ml.additive import fit_additive


def rows(spark):
    u, v = (F.pmod(F.xxhash64("id", F.lit(k)), F.lit(1000)) / 1000.0 for k in (1, 2))
    frame = spark.range(2000).select(u.alias("x"), v.alias("y"), F.when(F.col("id") % 3 > 0, F.lit("a")).alias("short"),
                                     F.concat(F.lit("n"), F.col("id") % 5).alias("long"), F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1000)).alias("r"))
    chance = 200 + 500 * F.col("x") + F.when(F.col("short").isNull(), 250).otherwise(0)
    return frame.withColumn("hit", (F.col("r") < chance).cast("int")).drop("r").coalesce(2).cache()


def test_fit_takes_few_passes_over_the_rows(spark):
    frame, group = rows(spark), uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "additive fit")
    try:
        fit_additive(frame, ["x", "y"], ["short", "long"], "hit", max_bins=32, n_pairs=2)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) < 60


def test_missing_category_has_a_weight_and_the_fit_is_calibrated(spark):
    frame = rows(spark)
    model = fit_additive(frame, ["x", "y"], ["short", "long"], "hit", max_bins=8, n_pairs=1)
    scored = model.contributions(frame).groupBy(F.col("short").isNull().alias("none")).agg(
        F.avg("p").alias("p"), F.avg("hit").alias("hit"), F.min("term_short").alias("term")).collect()
    for r in scored:  # at the optimum every bin's mean probability is its success rate, but for the slight penalty
        assert r["p"] == pytest.approx(r["hit"], abs=2e-3)
    assert next(r["term"] for r in scored if r["none"]) > 0.1


def test_one_class_has_its_probability_everywhere(spark):
    frame = rows(spark).withColumn("hit", F.lit(1))
    model = fit_additive(frame, ["x"], ["short", "long"], "hit", max_bins=4, n_pairs=1)
    assert model.contributions(frame).where("p < 1").count() == 0
