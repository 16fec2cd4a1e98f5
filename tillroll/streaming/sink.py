"""A keyed result table maintained by micro-batches.

Each micro-batch writes only the keys it changed, as ``batch_id=N`` under
the table folder. A replayed batch (after a failure, Spark re-runs the same
batch id with the same rows) overwrites its own folder, so nothing is
counted twice. Reading takes, per key, the rows of the latest batch that
wrote that key; ``compact`` folds the deltas into one snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """foreachBatch body: the batch's changed keys as one delta folder."""
    batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def batch_writer(path: str):
    return lambda df, batch_id: write_batch(df, batch_id, path)


def read_keyed(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table: every row of each key's latest batch."""
    deltas = spark.read.option("basePath", path).parquet(f"{path}/{BATCH}=*")
    latest = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return (deltas.withColumn("_rank", F.rank().over(latest)).where("_rank = 1")
            .drop("_rank", BATCH))


def compact(spark: SparkSession, path: str, keys: Sequence[str], into: str) -> None:
    """Write the current table as one snapshot folder (for readers that
    prefer a plain table); the deltas stay as the source of truth."""
    read_keyed(spark, path, keys).write.mode("overwrite").parquet(into)


def run_available(query_builder, checkpoint: str, table: str, output_mode: str = "update"):
    """Start a stream over everything available now and wait for it."""
    writer = (query_builder.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(table))
              .trigger(availableNow=True))
    q = writer.start()
    q.awaitTermination()
    return q
