"""Intermediate tables of one run, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import fresh_path

BATCH_ROWS, BATCH_BYTES = 1000, 4 << 20  # whole texts can be long
MAX_BROADCAST_ROWS = 4_000_000  # 64 MB of two numbers each on each executor


def few(rows: DataFrame) -> DataFrame:
    """``rows`` (a written table of short rows) to broadcast, so that what is joined with it stays in place; as it is beyond the bound."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` with as many underscores in front as none of the columns of ``df`` begins with."""
    taken, mark = [c.lower() for c in df.columns], "_"
    while any(c.startswith(mark) for c in taken):
        mark += "_"
    return [mark + name for name in names]


class Scratch:
    """Writes intermediate results as Parquet below ``spark.checkpoint.dir``.

    A written table cuts the lineage, survives a lost executor and tells Spark
    its size, so later joins are planned by what is really there. Each run has
    a folder of its own; ``drop`` removes tables this object wrote itself.

    The session hands rows to Python in short batches from then on, so that the
    memory of a task depends on the longest text and not on 10,000 of them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.base, self.made = spark, fresh_path(spark, "llm", name), {}
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)

    def table(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.base}/{len(self.made)}-{name}"
        df.write.parquet(path)
        self.made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.made.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
