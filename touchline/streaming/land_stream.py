"""Continuous landing of raw events as match files arrive.

The stream reads new files with the declared schema, drops copies of an event
across batches with streaming de-duplication by id (its state is kept in the
checkpoint), and writes every micro-batch into its own folder with overwrite.
Replaying a batch after a stop therefore rewrites the same folder with the
same rows, and restarting from the checkpoint neither loses nor repeats an
event. The rows of a batch are kept while its tables are written, so the
de-duplication runs once, and dealt by season and game, so that a season gets
few files rather than one from every task.

The de-duplication state holds every event id seen (events carry no event
time to expire it by), so it lives in the RocksDB state store, on local disk
of the executors and in the checkpoint, rather than on the JVM heap, unless
the session already names a state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.sources import raw_events as R
from touchline.sources.schemas import RAW_EVENT_SCHEMA

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_landing(spark: SparkSession, source_dir: str, games: DataFrame, landed_dir: str,
                  quarantine_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    provider = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(provider, None):
        spark.conf.set(provider, ROCKSDB_PROVIDER)
    reader = spark.readStream.schema(RAW_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source_dir)
    key = F.coalesce(F.col("id"), F.concat_ws("|", "game_id", "index", "timestamp", "type"))
    checked = R.validate(events).withColumn("_key", key).dropDuplicates(["_key"]).drop("_key")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.where(F.col("failed_rule").isNull()).drop("failed_rule")
        bad = batch.where(F.col("failed_rule").isNotNull())
        landed = R.with_competition(R.with_flat_location(good), games)
        (landed.repartitionByRange("competition_id", "season_id", "game_id", "index")
               .write.mode("overwrite").partitionBy("competition_id", "season_id")
               .parquet(f"{landed_dir}/batch_id={batch_id}"))
        bad.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        batch.unpersist()

    writer = checked.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_landed_stream(spark: SparkSession, landed_dir: str) -> DataFrame:
    df = spark.read.parquet(landed_dir).drop("batch_id")
    return (df.withColumn("competition_id", F.col("competition_id").cast("long"))
              .withColumn("season_id", F.col("season_id").cast("long")))
