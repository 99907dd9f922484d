"""CSV export of finished reports for use outside the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def export_csv(df: DataFrame, path: str) -> None:
    """UTF-8, comma separated, one header line; fields quoted only when they hold
    a comma, quote or line break, an inner quote doubled."""
    (df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
       .option("quoteAll", False).option("escape", '"').csv(path))


def read_csv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').schema(schema).csv(path)
