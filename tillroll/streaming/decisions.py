"""Release decisions on orders as they arrive.

Orders come as a stream; lines, stock, prices, outages and invoices are read as they
stand. Each order is decided as of the day it was placed, so neither its batch nor a
late arrival changes the verdict. Verdicts go to the ledger, a run per micro-batch: a
batch that is repeated after a failure takes the place of its first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import ledger
from tillroll.plans.desk import Desk
from tillroll.plans.waiting import PARAMETERS, release_routes, waiting
from tillroll.session import source_dir
from tillroll.streaming.sources import stream_table

RECIPE = "arriving_orders"


def stream_decisions(spark: SparkSession, folder: str, ledger_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Decide every order that has arrived since the last run, and return all verdicts so far.

    Orders that are neither placed nor held get none. An order that arrives again is decided
    again, and its latest decision counts.
    """
    desk = Desk(spark, folder)
    stored = spark.read.parquet(f"{folder.rstrip('/')}/sales_order.parquet").schema
    arriving = stream_table(spark, folder, "sales_order", max_files_per_trigger, schema=stored)

    def decide(batch: DataFrame, batch_id: int) -> None:
        orders = waiting(batch.select(*[F.col(c).alias(c.removeprefix("so_")) for c in batch.columns])).dropDuplicates(["order_number"])
        ledger.append_runs(release_routes(desk, orders, F.array("placed_date")), ledger_path, RECIPE,
                           F.lit(f"batch-{batch_id:09d}"), ["order_number"], PARAMETERS)

    (arriving.writeStream.option("checkpointLocation", checkpoint).foreachBatch(decide)
     .trigger(availableNow=True).start().awaitTermination())
    verdicts = ledger.read_verdicts(spark, ledger_path, RECIPE, "order_number long")
    latest = verdicts.groupBy("order_number").agg(F.max("run").alias("run"))
    return verdicts.join(latest, ["order_number", "run"], "left_semi").select("order_number", "as_of", "route")


def decide_arriving_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The verdicts on all orders of the folder; each run goes on where the last one stopped."""
    work = source_dir(spark, "stream_decisions", folder)
    return stream_decisions(spark, folder, f"{work}/ledger", f"{work}/checkpoint")
