"""Fact tables read as streams, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources.schemas import SCHEMAS


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 pattern: str = "{name}*.parquet", max_file_age: str = "36500d",
                 schema: StructType | None = None) -> DataFrame:
    """New files of table ``name`` in ``folder`` as a stream, oldest first.

    Files are matched by ``pattern`` (by default ``{name}.parquet`` and any
    later ``{name}-*.parquet`` drops), each micro-batch taking at most
    ``max_files_per_trigger`` files, or all that are there. A file much older
    than the newest one seen is still read: ``max_file_age`` lies beyond the age
    of any file. ``schema`` is needed for tables outside the retail world.
    """
    reader = spark.readStream.schema(schema or SCHEMAS[name]).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(f"{folder.rstrip('/')}/{pattern.format(name=name)}"))
