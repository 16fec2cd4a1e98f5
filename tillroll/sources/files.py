"""Typed CSV in and out: lookup maps, exports and event timelines.

Every CSV read names its schema; ``escape='"'`` keeps quoted JSON payloads
intact. Exports carry a header and are written by the executors, one file
per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_csv(spark: SparkSession, path: str, schema: StructType | str, **options) -> DataFrame:
    reader = (spark.read.schema(schema).option("header", True).option("escape", '"')
              .option("mode", "FAILFAST"))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def sink_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).option("header", True).option("escape", '"').csv(path)
