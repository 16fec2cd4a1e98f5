"""Latest stock per item and warehouse maintained from inventory read as a
stream, restated snapshots included.

Each micro-batch adds its own latest rows per (item, warehouse) to the table,
and a reader takes the rows at the greatest date over all batches. Rows of the
same date (a restatement) stay side by side, whichever batch brought them, and
the stream itself keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.snapshot import latest_snapshot
from tillroll.session import source_dir
from tillroll.streaming.sink import BATCH, write_batch
from tillroll.streaming.sources import stream_table

KEYS = ["item_sk", "warehouse_sk"]


def stream_latest_stock(spark: SparkSession, folder: str, table: str, checkpoint: str) -> DataFrame:
    """Process every inventory file available now, then return the table."""
    rows = stream_table(spark, folder, "inventory").select(
        F.col("inv_item_sk").alias("item_sk"), F.col("inv_warehouse_sk").alias("warehouse_sk"),
        "inv_date", F.col("inv_quantity_on_hand").alias("quantity_on_hand"))
    (rows.writeStream.option("checkpointLocation", checkpoint)
     .foreachBatch(lambda batch, batch_id: write_batch(latest_snapshot(batch, "inv_date", KEYS), batch_id, table))
     .trigger(availableNow=True).start().awaitTermination())
    deltas = spark.read.option("basePath", table).parquet(f"{table}/{BATCH}=*").drop(BATCH)
    return latest_snapshot(deltas, "inv_date", KEYS)


def stream_latest_stock_job(spark: SparkSession, path: str) -> DataFrame:
    """Bring the folder's table up to date; each run goes on where the last one stopped."""
    work = source_dir(spark, "stream_latest_stock", path)
    return stream_latest_stock(spark, path, f"{work}/table", f"{work}/checkpoint")
