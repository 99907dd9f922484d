"""The corpus pipeline: from all documents to sharded training text.

``STAGES`` are applied in order; each takes what the one before kept. The
result of every stage is written to the cluster's shared folder and read back,
so a lost executor costs one stage's tasks and not the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.jaccard import similar_documents
from touchline.llm.mixing import mix_sources, with_sizes
from touchline.llm.scratch import Scratch, few
from touchline.llm.sharding import assign_shards, write_shards
from touchline.llm.templates import find_leaks
from touchline.llm.toxicity import TOXIC_FROM, fit_toxicity, score_toxicity

SHARD_BYTES = 64 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity is ``TOXIC_FROM`` or more; the model learns from all labels."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model, name="_toxicity").where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of id and text in ``_key``, which tells documents apart that share an id or have none."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, one without an id only if none has one.

    Of rows that agree in id and text one stays; rows with neither id nor words all stay.
    """
    keyed, scratch = with_key(docs), Scratch(spark, "kept")
    groups = scratch.table(similar_documents(keyed, id_col="_key").groupBy("id").agg(
        F.min("component_id").alias("component"), F.max("n_shingles").alias("_shingles"), F.count("*").alias("_rows")), "groups")
    ids = keyed.select(F.col("_key").alias("id"), "doc_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id", "_shingles", "_rows")).alias("first")
    kept = scratch.table(groups.join(ids, "id").groupBy("component").agg(first).select(
        "first.id", ((F.col("first._rows") > 1) & ((F.col("first._shingles") > 0) | ~F.col("first.unnamed"))).alias("_repeated")), "kept")
    joined = lambda rows: keyed.join(few(rows), keyed["_key"] == rows["id"], "left_semi")
    return joined(kept.where("NOT _repeated")).union(joined(kept.where("_repeated")).dropDuplicates(["_key"])).drop("_key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, also with other values."""
    keyed = with_key(docs)
    leaks = find_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="_key").select("id").distinct()
    leaks = few(Scratch(spark, "leaked").table(leaks, "leaked"))
    return keyed.join(leaks, keyed["_key"] == leaks["id"], "left_anti").drop("_key")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words.

    The copies are settled without the texts and joined back by a hash of id and
    text. Rows of a source that agree in both are settled as one.
    """
    keyed = with_key(docs)
    sizes = with_sizes(keyed.select("_key", "source", "text"), name="_size").groupBy("_key", "source").agg(F.sum("_size").alias("_size"))
    mixed = mix_sources(sizes, size_col="_size", order_col="_key").where("copies > 0")
    copies = Scratch(spark, "copies").table(mixed.select(F.col("_key").alias("_of"), F.col("source").alias("_from"),
                                                           F.col("copies").alias("_copies")), "copies")
    taken = keyed.join(few(copies), (F.col("_key") == F.col("_of")) & F.col("source").eqNullSafe(F.col("_from")))
    return taken.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("_copies"))).alias("_copy")).drop("_copy")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of every document, at most ``SHARD_BYTES`` of text in each."""
    return assign_shards(docs, ["doc_id"], F.octet_length("text"), SHARD_BYTES)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; the result is stored with one file per shard."""
    scratch, docs = Scratch(spark, "pipeline"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = scratch.table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return write_shards(shard(spark, docs, sf_dir), f"{scratch.base}/shards")
