"""Returned units and amount per channel, reason and month, maintained from
the return tables read as streams (no watermark; state is one row per
channel, reason and month)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.channels import CHANNEL_RETURNS_SQL, CHANNELS, RETURNS_COLUMNS, RETURNS_TABLE
from tillroll.session import source_dir
from tillroll.streaming.sink import read_keyed, run_available
from tillroll.streaming.sources import stream_table

KEYS = ["channel", "reason_sk", "month"]


def returns_by_reason_stream(spark: SparkSession, folder: str) -> DataFrame:
    arms = []
    for i, channel in enumerate(CHANNELS):
        src = {name: spec[i] for name, spec in RETURNS_COLUMNS.items()}
        arms.append(stream_table(spark, folder, RETURNS_TABLE[channel])
                    .where(F.col(src["returned_date"]).isNotNull())
                    .select(F.lit(channel).alias("channel"),
                            F.col(src["reason_sk"]).alias("reason_sk"),
                            F.trunc(src["returned_date"], "month").alias("month"),
                            F.col(src["return_quantity"]).alias("qty"),
                            F.col(src["return_amount"]).alias("amt")))
    rets = reduce(lambda a, b: a.unionByName(b), arms)
    return rets.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("lines"),
                                   F.sum("qty").cast("bigint").alias("units"),
                                   F.sum("amt").alias("amount"))


def stream_returns_by_reason(spark: SparkSession, folder: str, table: str,
                             checkpoint: str) -> DataFrame:
    run_available(returns_by_reason_stream(spark, folder), checkpoint, table)
    return read_keyed(spark, table, KEYS).select(*KEYS, "lines", "units", "amount")


def stream_returns_by_reason_job(spark: SparkSession, path: str) -> DataFrame:
    """Bring the folder's table up to date; each run goes on where the last one stopped."""
    work = source_dir(spark, "stream_returns_by_reason", path)
    return stream_returns_by_reason(spark, path, f"{work}/table", f"{work}/checkpoint")


STREAM_RETURNS_BY_REASON_SQL = f"""
WITH ret AS ({CHANNEL_RETURNS_SQL})
SELECT channel, reason_sk, CAST(date_trunc('month', returned_date) AS DATE) AS month,
       COUNT(*) AS lines, CAST(SUM(return_quantity) AS BIGINT) AS units, SUM(return_amount) AS amount
  FROM ret WHERE returned_date IS NOT NULL GROUP BY 1, 2, 3
"""
