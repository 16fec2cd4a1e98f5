"""Monthly channel revenue maintained from the sales tables read as streams.

No watermark is set: a late row (an older month after newer ones) still
updates its month, and the state holds one running sum per (channel, year,
month), which the calendar bounds however much data arrives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.channels import CHANNELS, SALES_TABLE
from tillroll.plans.saved import CHANNEL_REVENUE_MONTHLY_SQL
from tillroll.session import source_dir
from tillroll.streaming.sink import read_keyed, run_available
from tillroll.streaming.sources import stream_table

KEYS = ["channel", "year", "month"]
PREFIX = {"store": "ss", "web": "ws", "marketplace": "cs"}


def monthly_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming aggregate: revenue per channel, year and month."""
    arms = []
    for channel in CHANNELS:
        p = PREFIX[channel]
        arms.append(stream_table(spark, folder, SALES_TABLE[channel])
                    .where(F.col(f"{p}_sold_date").isNotNull())
                    .select(F.lit(channel).alias("channel"),
                            F.year(f"{p}_sold_date").alias("year"),
                            F.month(f"{p}_sold_date").alias("month"),
                            F.col(f"{p}_ext_sales_price").alias("price")))
    lines = reduce(lambda a, b: a.unionByName(b), arms)
    return lines.groupBy(*KEYS).agg(F.sum("price").alias("revenue"))


def stream_channel_revenue_monthly(spark: SparkSession, folder: str, table: str,
                                   checkpoint: str) -> DataFrame:
    """Process every sales file available now, then return the table.

    Restarting with the same checkpoint resumes after the last committed
    micro-batch; the table keeps one delta per batch (see ``sink``).
    """
    run_available(monthly_revenue_stream(spark, folder), checkpoint, table)
    return read_keyed(spark, table, KEYS).select(*KEYS, "revenue").orderBy(*KEYS)


def stream_channel_revenue_monthly_job(spark: SparkSession, path: str) -> DataFrame:
    """Bring the folder's table up to date; each run goes on where the last one stopped."""
    work = source_dir(spark, "stream_channel_revenue_monthly", path)
    return stream_channel_revenue_monthly(spark, path, f"{work}/table", f"{work}/checkpoint")


STREAM_CHANNEL_REVENUE_MONTHLY_SQL = CHANNEL_REVENUE_MONTHLY_SQL.replace(
    "BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'", "IS NOT NULL")
