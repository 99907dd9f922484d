"""Landing a second provider's match files (JSON or XML) beside the first.

The files are read with a declared schema (never inferred), one event per
JSON line or per XML row element. The match id comes from the file path,
read through the ``_metadata`` column. Coordinates in percent of the pitch
(origin top left) become metres on the 105 x 68 m pitch (origin bottom
left), periods become numbers, copies of an event are dropped, and the
landed table is sorted by match and time inside its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions import geometry as geo

_POS = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

FEED_EVENT_SCHEMA = T.StructType([
    T.StructField("eventId", T.StringType()),
    T.StructField("matchPeriod", T.StringType()),
    T.StructField("eventSec", T.DoubleType()),
    T.StructField("teamId", T.LongType()),
    T.StructField("playerId", T.LongType()),
    T.StructField("eventName", T.StringType()),
    T.StructField("positions", T.ArrayType(_POS)),
])

# Period labels of the feed and their period numbers.
PERIODS = {"1H": 1, "2H": 2, "E1": 3, "E2": 4, "P": 5}


def read_feed(spark: SparkSession, path: str, fmt: str = "json", row_tag: str = "event",
              schema: T.StructType = FEED_EVENT_SCHEMA) -> DataFrame:
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
    if fmt == "xml":
        reader = reader.format("xml").option("rowTag", row_tag)
    else:
        reader = reader.format("json")
    return reader.load(path).select("*", F.col("_metadata.file_path").alias("source_file"))


def _period(col: str = "matchPeriod"):
    expr = None
    for label, n in PERIODS.items():
        expr = F.when(F.col(col) == label, F.lit(n)) if expr is None else expr.when(F.col(col) == label, F.lit(n))
    return expr.cast("int")


def normalize_feed(raw: DataFrame, match_pattern: str = r"match=(\d+)") -> DataFrame:
    """Feed events as flat rows in pitch metres, one row per event id.

    Copies go first: the feed's rows are narrower than the flat ones, and all
    of them are shuffled by event id.
    """
    raw = raw.where(F.col("eventId").isNotNull()).dropDuplicates(["eventId"])
    pos = F.col("positions")
    px = lambda i: F.get(pos, i)["x"] * geo.PITCH_LENGTH / 100.0
    py = lambda i: (100.0 - F.get(pos, i)["y"]) * geo.PITCH_WIDTH / 100.0
    return raw.select(
        F.col("eventId").alias("event_id"),
        F.regexp_extract("source_file", match_pattern, 1).cast("long").alias("match_id"),
        _period().alias("period_id"), F.col("eventSec").alias("time_seconds"),
        F.col("teamId").alias("team_id"), F.col("playerId").alias("player_id"),
        F.col("eventName").alias("event_name"),
        px(0).alias("start_x"), py(0).alias("start_y"),
        F.coalesce(px(1), px(0)).alias("end_x"), F.coalesce(py(1), py(0)).alias("end_y"),
        "source_file")


def land_feed(spark: SparkSession, path: str, out_dir: str, fmt: str = "json", row_tag: str = "event",
              match_pattern: str = r"match=(\d+)") -> DataFrame:
    """Land one feed folder as Parquet; a rerun replaces the table."""
    landed = normalize_feed(read_feed(spark, path, fmt, row_tag), match_pattern)
    (landed.repartitionByRange("match_id", "period_id", "time_seconds")
           .sortWithinPartitions("match_id", "period_id", "time_seconds")
           .write.mode("overwrite").parquet(out_dir))
    return spark.read.parquet(out_dir)
